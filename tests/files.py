"""Synthetic sample records and helpers for writing input files and reading job output."""

import glob
from pathlib import Path

EXPORT = """\
c0;incident_id;c2;c3;c4;reason;c6;2015-09-01T06:00:00.000;created_on;boro;c10;5
;1;;;;Heavy Traffic;;2015-09-01T05:00:00.000;;Harbour;;10-20 min
;2;;;;Heavy Traffic;;2015-09-01T07:00:00.000;;Harbour;"A;B";1 hour
;3;;;;Other;;2015-09-01T08:00:00.000;;South Isle;;est 8:30am
;4;;;;Flat Tire;;2015-09-01T09:00:00.000;;Harbour;;0
;5;;;;Accident;;2015-09-01T11:59:00.000;;;;1/0
;6;;;;Other;;2015-09-01T11:59:30.000;;Quarry;;unknown
;7;;;;Other;;2015-09-01T19:00:00.000;;Quarry;;1.2.3
;8;;;;;;2015-09-02T00:00:00.000;;Quarry;;20

;9;;;;Flat Tire;;2015-09-02T06:00:00.000;;Quarry;;1/2 hour
;10;;;;Other;;2015-09-04T12:00:00.000;;Île;;45
;11;;;;Other;;2015-9-4;;Quarry;;45
;12;;;;"Other;;2015-09-04T12:00:00.000;;Quarry;;45
"""

AVERAGE_LINES = [
    "01-09-2015,Harbour,37.5,Quarry,0.0,South_Isle,30.0",
    "02-09-2015,Quarry,25.0",
    "04-09-2015,Île,45.0",
]

RANKING_LINES = [
    "01-09-2015,AM,Heavy_Traffic,2,Accident,1,Flat_Tire,1,PM,Other,1",
    "02-09-2015,AM,Flat_Tire,1,PM,",
    "04-09-2015,AM,PM,Other,1",
]


def write_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_text(text, encoding="utf-8")
    return str(temp_path.rename(path))


def written_lines(folder: Path) -> list[str]:
    """Return the sorted lines of all non-hidden part files under `folder`."""
    part_files = glob.glob("**/part-*", root_dir=folder, recursive=True)
    return sorted(
        line
        for part_file in part_files
        for line in (folder / part_file).read_text(encoding="utf-8").splitlines()
    )
