"""eventide: ordered stream processing over sensor readings and text, on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions. Each has a batch
form that replays a stream in an explicit arrival order, and stateful ones have
a Structured Streaming form that agrees with it.
"""

__version__ = "0.1.0"
