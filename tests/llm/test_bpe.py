import tiktoken

from optlake.llm.bpe import PATTERN, decode, encode, read_ranks


def test_ids_equal_the_tokenizer_library_and_decode_to_the_text(odd_docs, no_docs):
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=read_ranks(), special_tokens={})
    tokens = encode(odd_docs)
    got = sorted(repr((r.doc_id, r.tokens)) for r in tokens.collect())
    assert got == sorted(repr((r.doc_id, whole.encode_ordinary(r.text or ""))) for r in odd_docs.collect())
    texts = sorted(repr((r.doc_id, bytes(r.bytes))) for r in decode(tokens).collect())
    assert texts == sorted(repr((r.doc_id, (r.text or "").encode())) for r in odd_docs.collect())
    assert encode(no_docs).count() == 0
