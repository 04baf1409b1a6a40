from __future__ import annotations

import random

from hostlens.llm.decontaminate import EDIT_RATE, benchmark_passages, character_masks, drop_contaminated, least_distance, normalized

ITEM = "the made-up question asks how many boats cross the wide river before noon on sunday"


def nearest_stretch(pattern, text):
    """Edit distance of the pattern to its nearest stretch of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (p != t)))
    return min(row)


def test_distance_matches_the_full_table():
    r = random.Random(4)
    for _ in range(300):
        pattern = "".join(r.choices("abc", k=r.randint(1, 70)))
        text = "".join(r.choices("abc", k=r.randint(0, 90)))
        assert least_distance(character_masks(pattern), len(pattern), text, 99) == nearest_stretch(pattern, text)


def test_edited_copies_are_found_and_others_left(spark, odd_docs, no_docs):
    edited = ITEM.replace("boats", "boots").replace("wide ", "wid ")
    too_far = ITEM.replace("boats", "horses").replace("river", "bridge")
    docs = {1: f"Before. {ITEM.upper()}\nAfter.", 2: "x " + ITEM.replace(" ", " \n "), 3: edited, 4: too_far, 5: ITEM[:60], 6: None, 7: ""}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    items = spark.createDataFrame([(9, ITEM), (9, ITEM), (10, None), (11, "short"), (12, "")], "item_id long, text string")
    found = {(x["doc_id"], x["item_id"], x["distance"]) for x in benchmark_passages(df, items).collect()}
    assert found == {(1, 9, 0), (2, 9, 0), (3, 9, 2)}
    in_blocks = {(x["doc_id"], x["item_id"], x["distance"]) for x in benchmark_passages(df, items, block_chars=30).collect()}
    assert in_blocks == found
    assert {x["doc_id"] for x in drop_contaminated(df, items).collect()} == {4, 5, 6, 7}
    assert drop_contaminated(odd_docs, items).count() == odd_docs.count()
    assert benchmark_passages(no_docs, items).count() == 0 and benchmark_passages(df, items.limit(0)).count() == 0


def test_short_items_count_word_for_word(spark):
    items = spark.createDataFrame([(1, "Who cut the red rope?"), (2, "Name a river"), (3, "cut the red rope"), (4, "---")], "item_id long, text string")
    docs = {
        1: "Quiz: who  cut the red\nrope? Nobody.",
        2: "First.\n  name a RIVER \nLast.",
        3: "They name a river after every boat.\n---\nIt cut the red ropes.",
        4: "Who cut the red robe?",
    }
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    assert {(x["doc_id"], x["item_id"], x["distance"]) for x in benchmark_passages(df, items).collect()} == {(1, 1, 0), (1, 3, 0), (2, 2, 0)}
    assert {x["doc_id"] for x in drop_contaminated(df, items).collect()} == {3, 4}


def test_search_matches_all_pairs(spark):
    """Items hidden in random texts with random edits, against the edit distance of every item to every text."""
    r = random.Random(8)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(60)]
    items = {i: " ".join(r.choices(words, k=r.randint(9, 16))) for i in range(12)}
    docs = {}
    for i in range(80):
        passage = list(items[i % 12])
        for _ in range(r.randint(0, 8)):
            at = r.randrange(len(passage))
            passage[at : at + r.randint(0, 1)] = r.choice(["", "x", "y z"[r.randint(0, 2)]])
        docs[i] = " ".join(r.choices(words, k=r.randint(0, 20))) + " " + "".join(passage) + " " + " ".join(r.choices(words, k=5))
    want = {}
    for i, text in docs.items():
        for item_id, item in items.items():
            distance = nearest_stretch(normalized(item), normalized(text))
            if distance <= int(EDIT_RATE * len(normalized(item))):
                want[i, item_id] = distance
    texts = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(x["doc_id"], x["item_id"]): x["distance"] for x in benchmark_passages(texts, benchmark).collect()}
    assert got == want and 20 < len(want) < 80
