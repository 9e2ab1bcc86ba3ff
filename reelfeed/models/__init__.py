"""Statistical models of the catalog and the feed: effects, predictions, segments and anomalies."""
