"""orderlens: purchase analytics, recommendations and customer segments on Spark.

The library turns raw restaurant and bar order lines into clean dimension tables,
purchase-cadence features, signed like/dislike ratings, a content-based two-tower
recommender, ranked recommendations and customer segment summaries. Every step is a
DataFrame-to-DataFrame function so that Catalyst plans, prunes and pushes down the
whole chain; Python runs inside tasks only where a model needs NumPy.
"""

__all__ = ["config"]
