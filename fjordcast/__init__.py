"""fjordcast: a Spark warehouse joining public-transport feeds with weather observations.

Raw inputs (station lists, observation responses and a GTFS feed) become a star
schema of stops, routes, stations, calendars and hourly temperature facts. Every
step is a DataFrame transform, so the same code runs on a laptop and a cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
