"""Statement texts as they lie in the output folder."""

from __future__ import annotations

import glob
import os

from quire import sinks


def test_statements_are_plain_files_like_those_of_sparks_writer(spark, scratch, monkeypatch):
    # made-up statements; the first is long enough for several tasks
    keys = ["1Ödön", "2O'Brien #1%41", "3"]
    lines = spark.createDataFrame([(key, n % 7, f"{n:05d}", "", f"{key} line {n} é") for key, size in zip(keys, (4000, 3, 1)) for n in range(size)],
                                  "statement_key string, section int, k1 string, k2 string, text string").repartition(5)

    def written(folder: str) -> dict[str, str]:
        sinks.write_statements(lines.where("statement_key != '3'"), folder)
        sinks.write_statements(lines, folder)  # replaces all
        sinks.write_statements(lines.where("statement_key != '3'"), folder)
        found = {name: sorted(glob.glob(f"{glob.escape(folder)}/{glob.escape(name)}/part-*")) for name in os.listdir(folder) if name.startswith("statement_key=")}
        return {name: "".join(open(p, encoding="utf-8").read() for p in parts) for name, parts in found.items()}

    plain = written(f"{scratch}/plain")
    assert sorted(plain) == sorted(f"statement_key={key}" for key in keys[:2])
    assert os.path.exists(f"{scratch}/plain/_SUCCESS")
    # nothing but the statement's text, no checksum files
    assert all(name.endswith(".txt") and not name.startswith(".") for key in keys[:2] for name in os.listdir(f"{scratch}/plain/statement_key={key}"))
    monkeypatch.setattr(sinks.files, "mounted", lambda *_: None)
    assert written(f"{scratch}/spark") == plain
