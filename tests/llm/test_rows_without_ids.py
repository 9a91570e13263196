"""Near duplicates among rows without ids."""

from starmart.llm import simhash


def test_one_near_copy_without_id_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    base = simhash.fingerprint(text)
    near = [t for t in (f"{text} end{i}" for i in range(40)) if 1 <= (simhash.fingerprint(t) ^ base).bit_count() <= 4]
    assert near
    copies = [text, *near]
    rows = [(None, t) for t in [*copies, "something else entirely here"]]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert simhash.keep_one_of_each(df).count() == 2
