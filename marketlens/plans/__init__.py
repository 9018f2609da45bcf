"""The pipeline's plans: staging, intermediate blocks, marts, the quality
suite, profiles, exploration, reports and the mart build, wired together by
``MarketModel``."""
