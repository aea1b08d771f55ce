"""sparktextprep: prepare, score and measure labelled text with Spark DataFrames.

Subpackages:

* ``functions``  – column expressions (text rules, array math, seeded hashing);
* ``sources``    – table and file readers/writers, the prepared-data cache;
* ``operators``  – DataFrame -> DataFrame building blocks (labels, tokens,
  sequences, metrics, vectors, sweeps);
* ``plans``      – the jobs over the project tables, one function per job;
* ``streaming``  – the corpus preparation steps on Structured Streaming.
"""

__version__ = "0.1.0"
