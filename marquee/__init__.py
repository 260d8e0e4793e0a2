"""Marquee: an Apache Spark pipeline that turns crawled pages into weekly box office rankings."""

__version__ = "0.1.0"
