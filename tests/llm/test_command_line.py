import numpy as np

from almanac.cli import build_parser, run
from almanac.jobs import get_module_jobs
from almanac.llm import jobs
from tests.llm.corpus import make_text_df


def test_packed_sequences_are_saved(spark, tmp_path):
    make_text_df(spark, ["hello world"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_path = str(tmp_path / "sequences")
    command = [
        "training_sequences",
        str(tmp_path),
        "--window",
        "4",
        "--pad-id",
        "7",
        "--save",
        output_path,
    ]
    run(spark, build_parser(get_module_jobs(jobs)).parse_args(command))
    [sequence] = spark.read.parquet(output_path).collect()
    assert sequence.lengths == [3] and np.frombuffer(sequence.ids, "<u4")[
        2:
    ].tolist() == [1, 7]
