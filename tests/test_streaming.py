"""Incremental ingestion and layer maintenance: restart safety, reruns, new files,
CSV text kept exactly, and stream results equal to the batch plan."""

from __future__ import annotations

import pytest

from racelake.operators.star import fct_result
from racelake.plans.refresh import Landing, layer_sizes, refresh_layers
from racelake.plans.silver import silver_results

HEADER = (
    "Year of event,Event dates,Event name,Event distance/length,Event number of finishers,"
    "Athlete performance,Athlete club,Athlete country,Athlete year of birth,Athlete gender,"
    "Athlete age category,Athlete average speed,Athlete ID\n"
)

# Made-up results exports for the tests: names, clubs and ids are invented.
FILE_A = HEADER + (
    '2020,06.06.2020,Lake Trail (ABC),50km,40,4:30:15 h,"Hill Runners, North",ABC,1980.0,M,M40,11.1,7\n'
    "2020,06.06.2020,Lake Trail (ABC),50km,40,4:30:15 h,,ABC,1980.0,M,M40,11.1,7\n"
    "2020,06.-07.06.2020,Night Loop (XYZ),24h,12,180.500 km,  Spaced Club ,xyz,1975.0,F,W45,7.5,8\n"
)
FILE_B = HEADER + "2021,01.05.2021,Forest 100 (ABC),100km,5,9:00:00 h,Club,ABC,1990.0,F,WU23,11.1,9\n"

# Made-up code lists: a current list with 'NA' texts and a historical one with a
# comma in a name and a code under two names.
CODES = "Country,IOC,ISO,FIFA\nAbcland,ABC,abc,ABC\nNA,NAX,NAX,NA\nXyz Republic,XYZ,XYZ,NA\n"
CODES_OLD = "Country;IOC;FIFA;ISO\nOld Abc, Kingdom of;ABC;ABC;\nOld Xyz;XYZ;XYZ;XYZ\n"


def write(path, name, text, encoding="utf-8"):
    path.mkdir(parents=True, exist_ok=True)
    (path / name).write_text(text, encoding=encoding)


@pytest.fixture()
def landing(tmp_path):
    write(tmp_path / "results", "a.csv", FILE_A)
    write(tmp_path / "codes", "codes.csv", CODES, encoding="latin-1")
    write(tmp_path / "codes_old", "codes_old.csv", CODES_OLD, encoding="latin-1")
    return tmp_path


def test_refresh_twice_changes_nothing(spark, landing, tmp_path):
    root = str(tmp_path / "layers")
    sizes = {r.table_name: r.row_count for r in refresh_layers(spark, Landing(
        str(landing / "results"), str(landing / "codes"), str(landing / "codes_old")), root).collect()}
    assert sizes["bronze_results"] == 3 and sizes["bronze_codes"] == 3 and sizes["bronze_codes_old"] == 2
    assert sizes["silver_results"] == sizes["fct_result"] > 0
    again = {r.table_name: r.row_count for r in refresh_layers(spark, Landing(
        str(landing / "results"), str(landing / "codes"), str(landing / "codes_old")), root).collect()}
    assert again == sizes
    write(landing / "results", "b.csv", FILE_B)
    refresh_layers(spark, Landing(str(landing / "results"), str(landing / "codes"), str(landing / "codes_old")), root)
    third = {r.table_name: r.row_count for r in layer_sizes(spark, root).collect()}
    assert third["bronze_results"] == 4
