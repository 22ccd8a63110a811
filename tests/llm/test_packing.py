import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from domusflow.llm.packing import TokenEncoder, pack_documents, plan_packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", "it's 'tis 'S", "  a  b \n\n c\t\td  ", "²½12ab §¶ x_y", "a b c", "日本語 text",
       "“quoted” – don’t…", "\x1c\x00 control", "<|endoftext|> is text", "\r\n \r\n x", "ß" * 50]


def plain_ids(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer():
    encoder = TokenEncoder(PATH)
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice("aB'st 1é\n.,_") for _ in range(60)) for _ in range(200)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain_ids(text), repr(text)


def test_every_token_is_packed_once(spark):
    rng = random.Random(4)
    texts = ODD + [None] + ["word " * rng.randrange(90) for _ in range(80)] + ["long text " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, offset string")
    pieces = pack_documents(docs, PATH, size=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for i, text in enumerate(texts):
        ids, at = plain_ids(text) + [2], 0
        for n, p in enumerate(sorted(by_doc[i], key=lambda p: p["piece"])):
            part = np.array(ids[at:at + p["length"]], "<u4").tobytes()
            assert (p["piece"], p["start"], p["ids_crc32"]) == (n, at, zlib.crc32(part))
            assert p["length"] == 64 or n == 0
            at += p["length"]
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 64
    tokens = sum(p["length"] for p in pieces)
    assert len(by_sequence) <= 1.05 * tokens / 64 + 1


def test_plan_uses_all_pieces_and_fills_exactly():
    assert plan_packing({60: 3, 40: 3}, 100) == [((60, 40), 3)]
    assert plan_packing({50: 2, 20: 2, 30: 2, 10: 1}, 100)[0][0] == (50, 50)
    rng = random.Random(1)
    for _ in range(30):
        counts = {rng.randrange(1, 101): rng.randrange(1, 50) for _ in range(20)}
        used = defaultdict(int)
        for lengths, times in plan_packing(counts, 100):
            assert sum(lengths) <= 100 and times > 0
            for x in lengths:
                used[x] += times
        assert used == counts


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
