"""svcwatch: incident detection over service telemetry, written as Spark jobs.

The package turns raw service events into labelled per-service time windows,
splits them chronologically, fits supervised and unsupervised detectors, picks
alert thresholds on validation data and reports detection quality across
repeated runs. Streaming jobs score live events with the same feature code.

Sub-packages:

* ``sources``   - typed readers and writers for telemetry, feeds and results.
* ``functions`` - column expressions shared by batch and streaming jobs.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``models``    - feature encoding, random forest and isolation forest detectors.
* ``plans``     - end-to-end jobs that read a folder of tables.
* ``streaming`` - Structured Streaming jobs.
"""

__version__ = "0.1.0"
