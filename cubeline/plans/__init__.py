"""Composite jobs: consolidation, the payload build and its queries."""

from cubeline.plans.build import CubeBuild

__all__ = ["CubeBuild"]
