from __future__ import annotations

import corpus_pipeline
from conftest_llm import ODD
from support import data_dir

from pitseq.llm.storage import written


def test_stages_keep_the_columns_and_every_document_ends_in_sequences(spark, corpus):
    folder, docs = data_dir("sf0.001"), corpus(ODD)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = written(stage(spark, docs, folder), name)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("start = 0").count() == docs.count()


def test_run(spark):
    assert corpus_pipeline.run(spark, data_dir("sf0.001")).count() > 0
