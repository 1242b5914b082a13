import os

from price_trends.__main__ import main
from price_trends.sources.tables import read_store

from textfiles import A_TRENDS, A_TXT, write_file


def test_load_then_rank(spark, workdir):
    src = os.path.join(workdir, "src")
    write_file(src, "a.txt", A_TXT)
    store, ranking = os.path.join(workdir, "store"), os.path.join(workdir, "rank")
    assert main(["load", src, store]) == 0
    assert {(r.code_dept, r.commune, r.annee): (r.prix_median, r.nb_ventes)
            for r in read_store(spark, store).collect()} == A_TRENDS
    assert main(["rank", store, ranking]) == 0
    rows = spark.read.parquet(ranking).collect()
    assert [(r.code_dept, r.commune, r.evolution) for r in rows] == [("01", "ÉVRY", 25.0)]


def test_per_file_upsert_stream_and_history(spark, workdir, capsys):
    from textfiles import B_TXT

    src = os.path.join(workdir, "src")
    write_file(src, "a.txt", A_TXT)
    write_file(src, "b.txt", B_TXT)
    per_file = os.path.join(workdir, "per-file")
    assert main(["load-per-file", src, per_file]) == 0
    assert read_store(spark, per_file).count() == 7

    store = os.path.join(workdir, "store")
    assert main(["load", src, store]) == 0
    new = os.path.join(workdir, "new")
    write_file(new, "c.txt", "30|05/05/2021|Vente|100000,00|Brie|01|Maison|50\n")
    assert main(["upsert", new, store]) == 0
    years = {r.annee: r.prix_median for r in read_store(spark, store).where("annee = 2021").collect()}
    assert years == {2021: 2000.0}
    assert read_store(spark, store).where("annee = 2020").count() == 3

    streamed = os.path.join(workdir, "streamed")
    assert main(["stream", src, streamed, "--checkpoint", os.path.join(workdir, "cp"), "--once"]) == 0
    assert read_store(spark, streamed).count() == 6

    capsys.readouterr()
    assert main(["history", store, "01", "BRIE"]) == 0
    out = capsys.readouterr().out
    assert "1000.13" in out and "2000.0" in out
