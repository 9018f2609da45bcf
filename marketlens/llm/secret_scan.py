"""Finds credentials in texts: known shapes, and strings too random to be words.

Known shapes are regular expressions. Everything else is judged by its Shannon
entropy: a window slides over each long run of key characters, and the run is reported
when some window is as mixed as only generated strings are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import let

#: Kind, pattern of a match, and pattern that a match must have to count.
KINDS: list[tuple[str, str, str | None]] = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
     r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$"""),
    ("access", r"AKIA[A-Z0-9]{16,}", None),
    ("hex", r"[0-9a-f]{24,}", None),
]

WINDOW = 20
#: Runs that may be keys. Long words are among them, but repeat their letters too much to reach the least entropy.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Least entropy in bits a character of a 20-character window, by the class of characters in the run.
LEAST_ENTROPY = {"hex": 3.0, "mixed": 3.7}
#: Random-looking strings that are no secrets: UUIDs, paths of several words, long numbers.
ALLOWED = [
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9/_=+-]+$",
    r"^/?([A-Za-z]+[-_/])+[0-9]*/?$",
]


#: Spans that are gathered before they are joined to those before.
GROUP = 200
#: Characters of a run that are looked at in one go: reaching a character takes as long as it is far from the start.
STRETCH = 200


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Spans of all leftmost matches, in code points: text between matches and matches alternate."""
    place = [k for k, _, _ in KINDS].index(kind) if kind in {k for k, _, _ in KINDS} else len(KINDS)
    empty = F.array().cast("array<struct<start:int,place:int,end:int,kind:string,found:string>>")

    def located(found: Column) -> Column:
        def with_gaps(gaps: Column) -> Column:
            def add(acc: Column, i: Column) -> Column:
                return let(acc["at"] + F.length(gaps[i]), lambda start: F.struct(
                    (start + F.length(found[i])).alias("at"),
                    F.array_append(acc["spans"], F.struct(
                        start.alias("start"), F.lit(place).alias("place"),
                        (start + F.length(found[i])).alias("end"), F.lit(kind).alias("kind"),
                        found[i].alias("found"))).alias("spans")))

            def add_group(acc: Column, first: Column) -> Column:
                # Appending copies the array, so spans are gathered in groups that stay short.
                some = F.sequence(first, F.least(first + GROUP, F.size(found)) - 1)
                start = F.struct(acc["at"].alias("at"), empty.alias("spans"))
                return let(F.aggregate(some, start, add), lambda group: F.struct(
                    group["at"].alias("at"), F.array_append(acc["groups"], group["spans"]).alias("groups")))

            start = F.struct(F.lit(0).alias("at"), F.slice(F.array(empty), 1, 0).alias("groups"))
            return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1, F.lit(GROUP)), start, add_group,
                               lambda acc: F.flatten(acc["groups"]))
        return F.when(F.size(found) == 0, empty).otherwise(let(F.split(text, pattern, -1), with_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def _valid(spans: Column, pattern: str | None) -> Column:
    return F.filter(spans, lambda s: s["found"].rlike(pattern)) if pattern else spans


def window_entropy(run: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits a character, of any ``window`` characters of ``run``.

    With n of each character, the entropy is log2(w) - sum(n * log2(n)) / w. Moving by one
    character changes the sum only for the character that leaves and the one that enters.
    """
    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n)).otherwise(F.lit(0.0))

    def times(char: Column, start: Column, length: Column) -> Column:
        part = F.substring(run, start, length)
        return F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def step(acc: Column, i: Column) -> Column:
        # Characters i-w+1 .. i-1 (from 1) stay; i-w leaves and i enters.
        kept_from = F.greatest(i - window + 1, F.lit(1))
        kept = i - kept_from
        left = F.when(i > window, let(times(F.substring(run, i - window, F.lit(1)), kept_from, kept),
                                      lambda n: weight(n + 1) - weight(n))).otherwise(F.lit(0.0))
        entered = let(times(F.substring(run, i, F.lit(1)), kept_from, kept), lambda n: weight(n + 1) - weight(n))
        return let(acc["sum"] - left + entered, lambda s: F.struct(
            s.alias("sum"), F.when(i >= window, F.least(acc["least"], s)).otherwise(acc["least"]).alias("least")))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"))
    return F.aggregate(F.sequence(F.lit(1), F.length(run)), start, step,
                       lambda acc: F.log2(F.lit(float(window))) - acc["least"] / window)


def run_entropy(run: Column, window: int = WINDOW) -> Column:
    """:func:`window_entropy` of a run of any length, by stretches that overlap by all but one character of a window."""
    def with_next(stretches: Column) -> Column:
        return F.array_max(F.transform(stretches, lambda part, i: window_entropy(
            F.concat(part, F.coalesce(F.left(F.get(stretches, i + 1), F.lit(window - 1)), F.lit(""))), window)))

    return let(F.regexp_extract_all(run, F.lit(f".{{1,{STRETCH}}}"), F.lit(0)), with_next)


def _random_runs(text: Column, known: Column) -> Column:
    """Runs that are random enough, on no allow-list and not part of a known secret."""
    def suspicious(s: Column, assigned: Column) -> Column:
        run = s["found"]
        least = F.when(run.rlike("^[0-9a-fA-F]+$"), LEAST_ENTROPY["hex"]).otherwise(LEAST_ENTROPY["mixed"])
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed = allowed | run.rlike(pattern)
        # A known key or digest lies wholly in a run, so the run tells by itself; only values of assignments may reach over its ends.
        overlaps = run.rlike("[0-9a-f]{24}|AKIA[A-Z0-9]{16}") | F.exists(
            assigned, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        return F.when(allowed | overlaps, F.lit(False)).otherwise(run_entropy(run) >= least)

    return let(F.filter(known, lambda k: k["kind"] == "assign"), lambda assigned: F.filter(
        _spans(text, "entropy", CANDIDATE), lambda s: suspicious(s, assigned)))


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, place, end, kind, found) in order of start, then kind.

    Positions count code points, the end excluded; ``place`` is the kind's place in the
    list of kinds. A NULL or empty text has no secrets. Rows are judged one by one, so
    repeated rows get equal results and an empty table stays empty. A column already named
    ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(*[_valid(_spans(body, kind, pattern), valid) for kind, pattern, valid in KINDS])
    found = let(known, lambda k: F.sort_array(F.concat(k, _random_runs(body, k))))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "secrets"]
    # Exploding a one-element array computes the spans once, however often they are used later.
    return docs.select(*kept, F.explode(F.array(found)).alias("secrets"))


def span_text(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
