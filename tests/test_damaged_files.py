"""Sound records load with all their values; damaged ones keep their full text. All lines are made up for the test."""

import os

from pitwall.plans import damaged_files
from pitwall.session import new_work_dir

RESULTS = ['{"resultId":1,"raceId":7,"driverId":3,"points":"NaN","time":"a\\nb"}', '{"resultId":2,"raceId":7',
           '{"resultId":3}', '{"resultId":"x","raceId":7}', '{"resultId":1,"raceId":7,"driverId":3,"points":"NaN","time":"a\\nb"}']
LAPS = ['7,3,1,1,"1:30\n.000",90000', '7,3,2,1,"1:31\n.000",n/a', '7,3,3,,,', '7,3,4', ' 7,3,5,1, x ,n/a']


def write(root, feed, lines):
    folder = f"{root}/{feed}/file_date=2024-01-07"
    os.makedirs(folder)
    with open(f"{folder}/part.txt", "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(lines) + "\n")


def test_nothing_is_lost(spark, tmp_path):
    write(tmp_path, "results", RESULTS)
    write(tmp_path, "lap_times", LAPS)
    warehouse = new_work_dir(spark, "t")
    report = damaged_files.load_damaged_files(spark, str(tmp_path), warehouse, ("results", "lap_times"))
    assert sorted(tuple(r) for r in report.collect()) == [
        ("lap_times", "2024-01-07", 5, 2, 3), ("results", "2024-01-07", 5, 3, 2)]
    text = lambda name: sorted(r.line for r in damaged_files.quarantined_lines(spark, warehouse, name).collect())
    assert text("results") == sorted([RESULTS[1], RESULTS[3]])
    assert text("lap_times") == sorted([LAPS[1], LAPS[3], LAPS[4]])
    sound = damaged_files.sound_rows(spark, warehouse, "lap_times").orderBy("lap").collect()
    assert [(r.lap, r.position, r.time, r.milliseconds) for r in sound] == [(1, 1, "1:30\n.000", 90000), (3, None, None, None)]
    assert [r.time for r in damaged_files.sound_rows(spark, warehouse, "results").orderBy("resultId").collect()] == ["a\nb", "a\nb", None]
