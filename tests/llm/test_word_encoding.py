"""Texts encoded word by word have the ids of the whole text."""

import os

import numpy as np

from shelfcast.llm import token_files

# Made-up texts with every kind of blank, contractions, accents and a control token.
TEXTS = ["", " ", "  ", "\n", "a", " a", "a ", "a  b", "a \n b", "a\n\n  b \n", "It's  we'll 'd x'd 's", "!\x1c !\x1c a\x1cb",
         "é ́e ́", "  a   b 　 c", "x<|endoftext|> <|endoftext|> y", "ΣΣ Σ. 12 345",
         "one two\tthree\t four one  two", "\U0001f600 \U0001f600\U0001f600  a", "\x85 a \x85b   c"]


def test_words_have_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer
    rng = np.random.default_rng(3)
    bits = [" ", " ", "  ", "\n", "\t", "a", "The", "'s", "'", "12", "!", "é", "́", " ", "\x1c", "\x85", "　", "</w>"]
    texts = TEXTS + ["".join(rng.choice(bits, 12)) for _ in range(4000)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        whole, calls = Tokenizer.from_file(path), token_files.encoder(path, 2)
        assert token_files.ids_by_word(whole)
        for text, got in zip(texts, calls(texts), strict=True):
            assert got.tolist() == whole.encode(text, add_special_tokens=False).ids + [2], repr(text)


def test_tokens_that_reach_over_blanks_need_whole_texts():
    from tokenizers import Tokenizer, models, pre_tokenizers
    phrases = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")]))
    assert not token_files.ids_by_word(phrases)
    phrases.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    assert not token_files.ids_by_word(phrases)


def test_plain_words_go_to_the_model_and_few_others_take_the_whole_tokenizer():
    from tokenizers import Tokenizer
    plain = ["word", "Word,", "end.\nNext", "Straße!!", "a-b", "...", "a_b|c"]
    others = ["don't", "12", "a\n", "\na", "a\n\nb", "é", "x<|endoftext|>", "Ω", " first"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        whole, calls = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)), []

        class Counted:
            def __getattr__(self, attribute):
                return getattr(whole, attribute)

            def encode(self, text, **options):
                calls.append(text)
                return whole.encode(text, **options)

        known = token_files.WordIds(Counted())
        for word in plain + others:
            text = word[1:] if word.startswith(" ") else " " + word
            assert np.frombuffer(known[word], "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(word)
        assert len(calls) == len(others)
