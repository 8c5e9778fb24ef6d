"""Parameters of the triage pipeline.

One frozen object drives every stage, so a run is fully described by its
config. Values are inlined into Spark expressions as literals, which keeps
them visible to constant folding and code generation.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TriageConfig:
    # Event weight: w1*severity + w2*event type score + w3*anomaly flag.
    w1: float = 0.5
    w2: float = 0.3
    w3: float = 0.2
    # Importance: alpha*weight*confidence + beta*novelty + gamma*correlation.
    alpha: float = 0.60
    beta: float = 0.25
    gamma: float = 0.15
    # Label thresholds, applied to the unrounded importance.
    threshold_low: float = 0.5
    threshold_medium: float = 1.0
    threshold_high: float = 1.6
    threshold_critical: float = 2.0
    # Trailing window of the burst counter, in seconds.
    frequency_window_seconds: int = 60
    # Half-width of the band around a counter anomaly, in seconds.
    anomaly_delta_seconds: int = 30
    # Width of the tumbling correlation bucket, in seconds.
    correlation_window_seconds: int = 30
    # Number of earlier rows of the same type and action that novelty compares against.
    history_window: int = 30
    # Year assumed for year-less header times; the text is read as UTC.
    year: int = 2024
    # Order-sensitive windows are cut into chunks of at most this many
    # sequence numbers per key, so one hot key never lands in one task.
    chunk_rows: int = 1 << 22
    # Site rules, added to the built-in tables: (service, needle, action) rules are tried
    # first, and (type, action or "*", score) entries replace those with the same key.
    class_rules: tuple[tuple[str, str, str], ...] = ()
    score_rules: tuple[tuple[str, str, float], ...] = ()

    def with_(self, **changes) -> "TriageConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = TriageConfig()

# Candidate settings for sites whose faults build up slowly: longer windows, and more
# weight on the kind of event than on its severity.
SLOW_FAULTS_CONFIG = DEFAULT_CONFIG.with_(
    w1=0.4,
    w2=0.4,
    beta=0.30,
    gamma=0.10,
    threshold_high=1.7,
    frequency_window_seconds=120,
    anomaly_delta_seconds=60,
    correlation_window_seconds=300,
)
