"""Batch and streaming analytics for sensor-tagged bees landing on a grid."""

from meadowgrid.settings import Settings

__all__ = ["Settings"]
