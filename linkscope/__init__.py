"""linkscope: malicious-URL analytics on Spark.

Loads labelled URL feeds, profiles them, derives lexical features with
native Spark expressions, joins stored DNS answers by host, rebalances
classes, trains, tunes, stacks, evaluates and applies Spark ML classifiers,
and runs the online scoring checks as Structured Streaming jobs.
"""

__version__ = "0.1.0"
