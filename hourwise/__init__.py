"""hourwise: hourly cloud-cost analytics on Spark.

Turns billing lines, usage samples and provider price catalogs into dense hourly
cost series keyed by ``series_id``, builds forecasting features, scores saved
tree models, raises budget alerts, explains forecasts and replays or learns
scaling and migration decisions, all as DataFrame jobs.
"""

from hourwise.session import prepare_session, work_dir

__all__ = ["prepare_session", "work_dir"]
