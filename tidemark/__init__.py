"""tidemark: event-stream analytics on Spark DataFrames and Structured Streaming.

Operators are plain functions from DataFrames to a DataFrame. Batch forms use
built-in Spark expressions so they stay inside the JVM and whole-stage codegen;
stream forms use Structured Streaming with watermarks and, where per-key state
or timers are needed, ``transformWithStateInPandas``.

Subpackages:

* ``sources``   table loaders, landed-file parsers, stream readers and sinks
* ``functions`` scalar helpers (string hash, JVM-style split) and user functions
* ``operators`` keyed, windowed, lateness, join, timer and pattern operators
* ``streaming`` streaming jobs with checkpoints and stateful processors
* ``plans``     named jobs that read the stored tables and compose the above
"""

__version__ = "0.1.0"
