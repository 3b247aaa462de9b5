from orderlens.llm import language


def test_a_rare_language_is_learned_in_a_large_table(spark):
    # texts are made up for the test
    rows = [(i, f"thoing werand ingtho {'andwer ' * (i % 5)}", "aa") for i in range(4000)] + [(5000 + i, "ciónado llaque adolla", "bb") for i in range(3)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), 100)
    assert model.languages == ["aa", "bb"]
    assert model.predict("llaque ciónado")[0] == "bb" and model.predict("werand thoing")[0] == "aa"
