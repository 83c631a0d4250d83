"""Moving stored files from one directory to another inside Spark tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StructField, StructType

from urlferry.session import ship_package
from urlferry.sinks import storage
from urlferry.sources.fetch import append_columns, arrow_schema, deal

MOVE_FIELDS = [StructField("moved", BooleanType())]


def move_files(df: DataFrame, to_col: str, *, dir_col: str = "output_dir", name_col: str = "file_name",
               storage_options: dict | None = None) -> DataFrame:
    """Moves the file ``dir_col/name_col`` of every row into the directory
    ``to_col`` of the same store, which is made if needed, and adds ``moved``.

    Directories and absent files are left alone. A row whose file is absent
    here but present there was moved by an earlier run of the task and counts
    as moved. Lazy: materialise the result once.
    """
    ship_package(df.sparkSession)
    opts = storage.WriteOptions(storage_options=storage.session_options(df.sparkSession, storage_options))
    schema = arrow_schema(MOVE_FIELDS)

    def move(made: dict, folder: str, name: str, to: str) -> dict:
        fs, base = storage.resolve(folder, opts)
        source, target = storage.child(base, name), storage.child(storage.resolve(to, opts)[1], name)
        (exists, _, is_dir), (there, _, _) = storage.stat(fs, [source, target])
        if exists and not is_dir:
            if to not in made:
                fs.create_dir(target.rpartition("/")[0], recursive=True)
                made[to] = True
            fs.move(source, target)
        return {"moved": bool(exists and not is_dir or not exists and there)}

    def run(batches):
        made: dict = {}
        for batch in batches:
            places = zip(*(batch.column(c).to_pylist() for c in (dir_col, name_col, to_col)))
            yield append_columns(batch, [move(made, *place) for place in places], schema)

    return deal(df).mapInArrow(run, StructType(list(df.schema.fields) + MOVE_FIELDS))
