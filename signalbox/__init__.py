"""Signalbox: load, validate and analyse GTFS timetables and GTFS-Realtime feeds on Apache Spark."""

__version__ = "0.1.0"
