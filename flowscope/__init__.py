"""flowscope: network-flow and log analytics on Apache Spark.

The package turns raw bidirectional NetFlow lines into typed flow records,
mines per-host-pair traces for botnet command-and-control behaviour
(volume, timing and periodicity features, standardisation and k-means),
routes and publishes records to topics and search indices, and covers the
everyday exploration that goes with it: page-view aggregates, SQL over JSON
documents and word counts.

Every operator is a plain function from DataFrame(s) to a DataFrame, so the
same code serves batch jobs and Structured Streaming queries.  Sub-packages:

* ``functions`` - column expressions (line patterns, number checks, time
  conversion, tokenisation, hashing, ranking helpers).
* ``sources``   - readers and writers: text lines, JSON, topics, archives,
  search-index exports.
* ``operators`` - the data work: flow parsing, traces, periodicity,
  clustering, investigation, malware families, page views, episodes, words,
  routing.
* ``streaming`` - long-running Structured Streaming jobs built from the
  batch operators.
* ``plans``     - ready-made jobs that read the standard tables from a folder
  and return the result of one analysis.
"""

__version__ = "0.1.0"
