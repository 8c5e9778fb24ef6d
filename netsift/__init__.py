"""netsift: network syslog triage on Spark.

Raw log lines become typed events; events are classified, masked and scored
(severity, rule tier, burst frequency, novelty, counter-anomaly proximity,
correlation clusters) into an importance score and a label, with ranked,
cluster and noise reports on top. Batch jobs and streaming jobs share the
same column expressions.
"""

from netsift.config import DEFAULT_CONFIG, TriageConfig

__all__ = ["DEFAULT_CONFIG", "TriageConfig"]
