"""Streaming and batch analytics over a feed of coin transactions, built on Apache Spark."""
