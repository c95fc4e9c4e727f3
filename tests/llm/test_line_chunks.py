import random

from kaiten.llm.line_chunks import documents_without_passages, without_repeated_passages


def lines(prose, seed, n, words=12):
    return [prose(seed * 1000 + i, words) for i in range(n)]


def cleaned(spark, docs, **options):
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    return {r.doc_id: (r.text, [tuple(x) for x in r.removed_lines]) for r in without_repeated_passages(frame, **options).collect()}


def test_passage_goes_from_all_but_the_first_document(spark, prose):
    passage = lines(prose, 1, 6)
    own = {i: lines(prose, 10 + i, 9) for i in range(40)}
    docs = [(i, "\n".join(own[i][:i % 9] + passage + own[i][i % 9:])) for i in own]
    out = cleaned(spark, docs)
    assert out[0] == (docs[0][1], [])
    for i in range(1, 40):
        assert out[i][0] == "\n".join(own[i]), i


def test_passage_inside_copied_documents(spark, prose):
    passage, a, b = lines(prose, 1, 6), lines(prose, 2, 8), lines(prose, 3, 8)
    both = "\n".join(a[:4] + passage + a[4:])
    out = cleaned(spark, [(1, both), (2, both), (3, "\n".join(b[:3] + passage + b[3:]))])
    assert out[1][0] == both and out[2][0] == "" and out[3][0] == "\n".join(b)


def test_short_phrases_and_single_lines_stay(spark, prose):
    line, pair = prose(1, 80), [prose(2, 10), prose(3, 10)]
    docs = [(i, "\n".join([line, *lines(prose, i + 5, 3), *pair, *lines(prose, i + 50, 3)])) for i in range(5)]
    assert all(out == (dict(docs)[i], []) for i, out in cleaned(spark, docs).items())


def test_blank_lines_inside_and_repeats_in_one_document(spark, prose):
    passage = "\n\n".join(lines(prose, 1, 6))
    out = cleaned(spark, [(1, f"{passage}\nmiddle line\n{passage}\nend")])
    assert out[1][0] == f"{passage}\nmiddle line\nend"


def test_odd_rows_come_back_unchanged(spark, odd_texts):
    docs = list(enumerate(odd_texts)) + [(None, "a\nb"), (None, None), (3, odd_texts[3]), (3, odd_texts[3])]
    frame = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, line string")
    out = without_repeated_passages(frame)
    assert sorted(map(str, (r[:3] for r in out.collect()))) == sorted(str((*d, "kept")) for d in docs)
    assert without_repeated_passages(frame.limit(0)).count() == 0


def test_query_covers_every_document(spark, sf0001):
    assert documents_without_passages(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()


def test_parts_quoted_on_their_own(spark, prose):
    whole, own = lines(prose, 1, 6, 20), lines(prose, 2, 2)
    docs = [(1, "\n".join(whole)), (2, "\n".join([own[0], *whole[:3]])), (3, "\n".join([*whole[2:], own[1]]))]
    out = cleaned(spark, docs)
    assert [out[i][0] for i in (1, 2, 3)] == [docs[0][1], *own]


def test_first_occurrence_with_other_blank_lines(spark, prose):
    passage = lines(prose, 1, 6)
    docs = [(1, "\n".join([*passage[:3], "", *passage[3:]])), (2, "\n".join([*passage, "end"])), (3, "\n".join(["start", *passage]))]
    out = cleaned(spark, docs)
    assert [out[i][0] for i in (1, 2, 3)] == [docs[0][1], "end", "start"]


def test_query_takes_single_long_lines(spark, prose, tmp_path):
    line = prose(1, 80)
    docs = [(1, line), (2, line), (3, f"start\n{line}\nend"), (4, prose(2, 80))]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    out = {r.doc_id: r.text for r in documents_without_passages(spark, str(tmp_path)).collect()}
    assert out == {1: line, 2: "", 3: "start\nend", 4: docs[3][1]}


def brute_force(docs, least_words, least_lines):
    """Numbers of the lines that belong to any run found before, without overlap, and of blank lines between them."""
    runs, gone = {}, {i: set() for i, _ in docs}
    for i, text in sorted(docs):
        full = [(n, line) for n, line in enumerate(text.split("\n")) if line.strip()]
        for a in range(len(full)):
            for b in range(a + least_lines, len(full) + 1):
                run = tuple(line for _, line in full[a:b])
                if sum(len(line.split()) for line in run) >= least_words:
                    first, last = runs.setdefault(run, (i, full[b - 1][0]))
                    if first != i or full[a][0] > last:
                        gone[i].update(range(full[a][0], full[b - 1][0] + 1))
        for (m, _), (n, _) in zip(full, full[1:]):
            if {m, n} <= gone[i]:
                gone[i].update(range(m, n))
    return gone


def test_random_lines_match_brute_force(spark):
    rng = random.Random(5)
    known = ["a", "b c", "d e f", "g h i j k", "", " "]
    docs = [(i, "\n".join(rng.choice(known) for _ in range(rng.randrange(1, 25)))) for i in range(60)]
    for least_lines in (1, 2, 3):
        gone = brute_force(docs, 9, least_lines)
        assert sum(map(len, gone.values())) > 50
        for i, (_, ranges) in cleaned(spark, docs, least_words=9, least_lines=least_lines).items():
            assert {n for a, b in ranges for n in range(a, b + 1)} == gone[i], i
