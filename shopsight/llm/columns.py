"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

SLICE_CHARS = 4_000_000


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def slices(texts: list[str | None], chars: int = SLICE_CHARS) -> Iterator[list[str | None]]:
    """Runs of texts of about ``chars`` characters, at least one text each."""
    run, held = [], 0
    for text in texts:
        run.append(text)
        held += len(text or "")
        if held >= chars:
            yield run
            run, held = [], 0
    if run:
        yield run
