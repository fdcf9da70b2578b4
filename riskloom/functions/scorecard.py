"""A rule scorecard: a base value plus weighted rules, capped, then banded.

Weights are added left to right in doubles, in the order given, because
the sum's rounding decides some bands (0.1 + 0.2 + 0.4 is not 0.7 in
doubles). A rule that does not fire adds 0.0, which leaves the running sum
bit-for-bit unchanged, so the expression is one projection with no Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    condition: Column
    weight: float


@dataclass(frozen=True)
class Band:
    label: str
    threshold: float
    inclusive: bool = False  # True: score >= threshold; False: score > threshold


@dataclass
class Scorecard:
    base: float
    rules: Sequence[Rule]
    cap: float = 0.95
    bands: Sequence[Band] = field(default_factory=tuple)
    default_band: str = "LOW"

    def score(self) -> Column:
        total = F.lit(float(self.base))
        for rule in self.rules:
            total = total + F.when(rule.condition, F.lit(float(rule.weight))).otherwise(F.lit(0.0))
        return F.least(total, F.lit(float(self.cap)))

    def band(self, score: Column) -> Column:
        out = None
        for band in self.bands:
            cond = score >= F.lit(band.threshold) if band.inclusive else score > F.lit(band.threshold)
            out = F.when(cond, F.lit(band.label)) if out is None else out.when(cond, F.lit(band.label))
        return F.lit(self.default_band) if out is None else out.otherwise(F.lit(self.default_band))
