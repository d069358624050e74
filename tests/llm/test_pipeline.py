import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_sequences(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "quality classifier"
    pieces = packed.toPandas()
    assert 0 < pieces.doc_id.nunique() < 200 and pieces.groupby("sequence_id").length.sum().max() <= 1024


def test_documents_of_four_fifths_similarity_are_near_duplicates(spark):
    # Invented words: 20 of 200 shingles differ on either side, a similarity of 0.82.
    words = [f"w{n}" for n in range(204)]
    edited = [f"{w}x" if n in (20, 60, 100, 140) else w for n, w in enumerate(words)]
    documents = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.deduplicate_documents(spark, documents, "").collect()] == [1]
