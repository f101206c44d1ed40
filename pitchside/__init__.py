"""pitchside: cricket matchup analytics as Spark jobs.

Segment players with k-means, pool head-to-head history into
cluster-against-cluster outcome counters, and turn a ball-by-ball feed,
team sheets and fixtures into scorecards, results and forecasts.
Jobs live in ``pitchside.plans`` and ``pitchside.streaming.feeds``.
"""

__version__ = "0.1.0"
