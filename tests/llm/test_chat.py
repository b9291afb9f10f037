from barforge.llm import chat

SCHEMA = f"conv_id long, turn long, role string, parts {chat.PARTS}"


def test_control_strings_survive():
    # made up for this test: texts that try to look like the template
    for text in ("</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\/s>", "[\\INST] [[INST]", "<<|", "", "a\\<b"):
        assert chat.unescape(chat.escape(text)) == text
        turns = [{"role": text, "parts": [{"kind": "text", "text": text}]}] * 2
        assert chat.read_turns(chat.format_turns(turns)["formatted"]) == [(text, text)] * 2


def test_parts_are_flattened_in_order(spark):
    rows = [(1, 1, "assistant", [("text", "I see <", None, None), ("text", "|end|> two", None, None)]),
            (1, 0, "user", [("text", "look", None, None), ("image", None, "img/1", 2), ("audio", None, "snd/1", 10),
                            ("document", None, None, None), ("other", "odd", None, None), None]),
            (2, None, None, None), (None, 0, "user", []), (None, 0, "user", [])]
    table = chat.format_chats(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: r for r in table.collect()}
    assert got[1].formatted == ("<|turn|>user<|text|>look<|image|><|audio|><|document|>odd<|end|>"
                                "<|turn|>assistant<|text|>I see <\\|end|> two<|end|>")
    assert [(a.kind, a.ref, a.tokens) for a in got[1].attachments] == [
        ("image", "img/1", 512), ("audio", "snd/1", 250), ("document", None, 0)]
    assert all(got[1].formatted[a.at:].startswith(f"<|{a.kind}|>") for a in got[1].attachments)
    assert got[1].expanded_tokens == 762
    said = {r.conv_id: r for r in chat.digests(table).collect()}
    assert (said[1].n_turns, said[1].loss_chars, said[2].n_turns, said[None].n_turns) == (2, len("I see <|end|> two"), 1, 2)
    assert chat.format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
