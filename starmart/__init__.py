"""starmart: raw music-app JSON to an analytics-ready star schema, on Spark.

The package loads an activity log and a song catalogue into typed staging
tables, derives a song-play fact table with user, song, artist and time
dimensions, and ships the reports a data team runs on top of them.  Every
transform is a DataFrame plan, so Catalyst prunes, pushes filters down and
picks join strategies; Python code only assembles plans.
"""

__all__ = ["spec", "session", "warehouse"]
