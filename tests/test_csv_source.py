"""The labelled corpus in its original headerless CSV form."""

from __future__ import annotations

from polarity.operators.corpus import prepare_corpus
from polarity.sources.tables import read_labeled_csv


def test_csv_reader_defaults_and_options(spark, tmp_path):
    # Made-up corpus lines: an empty field, a lone space, a quoted newline, doubled quotes.
    path = tmp_path / "corpus.csv"
    path.write_text(
        '1,Acme,Positive,great phone\n'
        '2,Acme,Negative,\n'
        '3,,Irrelevant, \n'
        '4,Acme,Neutral,"two\nlines"\n'
        '5,Acme,Positive,"say ""hi"""\n',
        encoding="utf-8",
    )
    default = read_labeled_csv(spark, str(path)).collect()
    by_id = {r["id"]: r for r in default if r["id"] is not None}
    assert by_id[1]["text"] == "great phone"
    assert by_id[2]["text"] is None
    assert by_id[3]["entity"] is None and by_id[3]["text"] == " "
    assert by_id[4]["text"] == "two"  # a quoted newline ends the record by default
    multi = {r["id"]: r for r in read_labeled_csv(spark, str(path), multi_line=True, escape='"').collect()}
    assert multi[4]["text"] == "two\nlines"
    assert multi[5]["text"] == 'say "hi"'
    prepared = {r["id"]: r for r in prepare_corpus(read_labeled_csv(spark, str(path))).collect()}
    assert 2 not in prepared
    assert prepared[3]["target"] == "Neutral" and prepared[3]["cleaned_text"] == " "
