import os

from dropzone.__main__ import main
from dropzone.jobs import catalogue


def test_catalogue_lists_jobs():
    jobs = catalogue()
    assert "kill_heatmap" in jobs and "squad_groups" in jobs and len(jobs) >= 70


def test_run_one_job(spark, sf0001, scratch):
    out = os.path.join(scratch, "heat")
    assert main(["kill_heatmap", sf0001, out, "--master", "local[2]"]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["map_code", "cx", "cy", "n", "level"] and back.count() > 0
