"""Token ids of texts that are encoded piece by piece."""

import pytest

pytest.importorskip("tokenizers")

from loomkit.llm.token_ids import PieceEncoder, tokenizer_path


class Counted:
    """A tokenizer that counts how often it is called."""

    def __init__(self, tokenizer):
        self.tokenizer, self.calls = tokenizer, 0

    def encode(self, *args, **kwargs):
        self.calls += 1
        return self.tokenizer.encode(*args, **kwargs)


def test_new_pieces_are_encoded_together_and_equal_whole_texts():
    encoder = PieceEncoder(tokenizer_path())
    whole = encoder._tokenizer
    encoder._tokenizer = counted = Counted(whole)
    texts = ["Straße, ÇA VA?  it's 3 km\n", "", "été ́x İstanbul 漢字 🙂🙂", "don't--stop \t'll a.b", " "]
    ids, counts = encoder.encode([t.encode() for t in texts])
    expected = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]
    assert counted.calls == 1
