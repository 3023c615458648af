"""The gold layer: the star schema and the three marts, built from silver.

Dimensions and marts are recomputed from scratch on each refresh (they are small next
to the fact), while the fact is appended incrementally by the stream in
`racelake.streaming.layers`. `build_star` is the batch form used by one-off jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..operators import marts as M
from ..operators import star as S


@dataclass
class Star:
    fact: DataFrame
    dim_event: DataFrame
    dim_date: DataFrame
    dim_athlete: DataFrame

    def mart_distance(self) -> DataFrame:
        return M.mart_distance(self.fact, self.dim_event, self.dim_date)

    def mart_length(self) -> DataFrame:
        return M.mart_length(self.fact, self.dim_event, self.dim_date)

    def mart_athlete_year(self) -> DataFrame:
        return M.mart_athlete_year(self.fact, self.dim_athlete, self.dim_date)

    def event_star(self) -> DataFrame:
        return S.event_star(self.fact, self.dim_event, self.dim_date)

    def athlete_star(self) -> DataFrame:
        return S.athlete_star(self.fact, self.dim_athlete, self.dim_date)

    def athlete_career(self) -> DataFrame:
        return M.athlete_career(self.fact, self.dim_event, self.dim_date)

    def results_after_year(self, year: int = 2023) -> DataFrame:
        return S.results_after_year(self.fact, self.dim_event, self.dim_date, year)


def build_star(silver: DataFrame, fact: DataFrame | None = None) -> Star:
    """Fact and dimensions over a silver table (pass a stored fact to reuse it)."""
    return Star(
        fact=fact if fact is not None else S.fct_result(silver),
        dim_event=S.dim_event(silver),
        dim_date=S.dim_date(silver),
        dim_athlete=S.dim_athlete(silver),
    )
