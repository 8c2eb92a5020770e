"""Loading of tab-separated tables; all values are made up for the test."""

from patentlens.plans.ingest import load_bulk_text
from patentlens.sources.tables import BULK_TABLES, SCHEMAS


def test_values_survive_and_broken_lines_are_kept(spark, tmp_path):
    for name in BULK_TABLES:
        (tmp_path / f"{name}.tsv").write_text("\t".join(SCHEMAS[name].fieldNames()) + "\n")
    texts = ["", " 007 ", 'say ""hi"" \\', "tab\there", "two\r\nlines\n", "é😀", "null"]
    lines = [f'"0{i}"\t{i}\t"{t}"' for i, t in enumerate(texts)] + ['"x"\t\t', '"x"\t\t', "broken", '"y"\tnot a number\t"z"']
    with open(tmp_path / "other_reference.tsv", "a", newline="") as f:
        f.write("\n".join(lines) + "\n")
    report = {r.table_name: tuple(r)[1:] for r in load_bulk_text(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    values = [t.replace('""', '"') for t in texts]
    assert report.pop("other_reference") == (9, 2, 4, sum(map(len, values)) + 2 * 7 + 2)
    assert set(report.values()) == {(0, 0, 0, 0)} and len(report) == 5
    loaded = spark.read.parquet(f"{tmp_path}/out/other_reference.parquet").collect()
    assert sorted((r.patent_id, r.reference_sequence, r.reference_text) for r in loaded if r.patent_id != "x") == [(f"0{i}", i, v) for i, v in enumerate(values)]
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected.parquet").collect()
    assert {(r.table_name, r.line.strip()) for r in rejected} == {("other_reference", "broken"), ("other_reference", '"y"\tnot a number\t"z"')}
