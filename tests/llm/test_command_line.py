"""End-to-end CLI test, from synthetic HTML pages to training sequences."""

import json

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.llm.__main__ import main
from tallyhouse.llm.queries import PIECE_MODEL_FILE, WORD_TOKENIZER_FILE
from tests.llm.support import generate_text


def test_commands_chain_through_parquet(spark, tmp_path):
    def run_command(operator: str, source: str, **kwargs) -> list[dict]:
        paths = [str(tmp_path / source), str(tmp_path / operator)]
        main([operator, *paths, "--args", json.dumps(kwargs)])
        return pq.read_table(tmp_path / operator).to_pylist()

    texts = [generate_text(0, 50), generate_text(1, 40)]
    pages = [f"<nav>Home</nav><p>{texts[0]}", f"<p>{texts[1]}<p>{texts[0]}"]
    pq.write_table(pa.table({"doc_id": [0, 1], "html": pages}), tmp_path / "pages")
    run_command("extract-text", "pages")
    run_command("remove-repeats", "extract-text")
    run_command("encode", "remove-repeats", model_path=PIECE_MODEL_FILE, packed=True)
    assert {
        row["decoded"]
        for row in run_command("decode", "encode", model_path=PIECE_MODEL_FILE)
    } == set(texts)

    (sequence,) = run_command(
        "pack", "remove-repeats", tokenizer_path=WORD_TOKENIZER_FILE, end_id=2, pad_id=0
    )
    assert len(sequence["ids"]) == 4 * 4096 and len(sequence["pieces"]) == 2
