"""Steps whose rows unfold in memory get tasks that read little."""

from racelake import session
from racelake.operators.overlaps import club_spellings, related_races
from racelake.plans import jobs

SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_unfolding_steps_run_in_small_tasks(spark, small_dir, monkeypatch):
    sizes, stored = {}, session._stored

    def noted(spark, rows, name):
        sizes[name] = spark.conf.get(SIZE, None)
        return stored(spark, rows, name)

    monkeypatch.setattr(session, "_stored", noted)
    before = spark.conf.get(SIZE, None)
    # Made-up starts of two athletes.
    rows = [("A", 1, "Club"), ("B", 1, "Clubs"), ("B", 2, "Club")]
    raw = spark.createDataFrame(rows, "event_name string, athlete_id bigint, athlete_club string")
    assert related_races(raw).count() == 2
    assert club_spellings(raw).count() == 1
    jobs.athlete_career(spark, small_dir)
    assert {sizes[name] for name in ("related-races", "club-pairs", "athlete_career")} == {"8MB"}
    assert sizes["starts"] == before == spark.conf.get(SIZE, None)
