"""Chat formatting: typed content parts become one training text a conversation.

A visitor flattens each message's parts in order: text is escaped, and an image,
audio clip or document becomes a placeholder whose reference and expanded token
count are recorded. Control strings inside texts are escaped so that reading the
output back gives every role and text unchanged.
"""

import hashlib
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tokens that one unit of an attachment expands to: an image tile, a second of sound, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}

PARTS = "array<struct<kind:string,text:string,ref:string,units:int>>"
CHAT_SCHEMA = ("conv_id long, formatted string, loss array<struct<start:int,end:int>>, "
               "attachments array<struct<kind:string,ref:string,tokens:long,at:int>>, expanded_tokens long")

# A control string is `<|`, `<s>`, `</s>`, `[INST]` or `[/INST]`. One in a text gets a
# backslash after its first character, and one that already has backslashes there gets
# one more, so reading back takes exactly one away and no text reads as a control string.
_CONTROL = re.compile(r"<(?=\\*(?:\||/?s>))|\[(?=\\*/?INST\])")
_ESCAPED = re.compile(r"<\\(?=\\*(?:\||/?s>))|\[\\(?=\\*/?INST\])")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)
_ATTACHED = re.compile(r"<\|(?:image|audio|document)\|>")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0], text)


@dataclass
class Flattener:
    """Visits content parts; `out` is the text so far and `attachments` what it refers to.

    Neighbouring text parts are escaped as one, since a control string may span them.
    """

    out: list[str] = field(default_factory=list)
    unescaped: str = ""
    length: int = 0
    attachments: list[dict] = field(default_factory=list)

    def write(self, text: str) -> None:
        text, self.unescaped = escape(self.unescaped) + text, ""
        self.out.append(text)
        self.length += len(text)

    def visit(self, part) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_text)(part)

    def visit_text(self, part) -> None:
        self.unescaped += part["text"] or ""

    def _attach(self, part) -> None:
        self.write("")
        units = max(int(part["units"] or 0), 0)
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "at": self.length,
                                 "tokens": units * TOKENS_PER_UNIT[part["kind"]]})
        self.write(f"<|{part['kind']}|>")

    visit_image = visit_audio = visit_document = _attach


def format_turns(turns) -> dict:
    """One conversation's text, the spans of it that are trained on, and its attachments."""
    f, loss = Flattener(), []
    for turn in turns:
        f.write(f"<|turn|>{escape(turn['role'] or '')}<|text|>")
        start = f.length
        for part in turn["parts"] if turn["parts"] is not None else ():
            if part is not None:
                f.visit(part)
        f.write("")
        if turn["role"] == "assistant":
            loss.append({"start": start, "end": f.length})
        f.write("<|end|>")
    return {"formatted": "".join(f.out), "loss": loss, "attachments": f.attachments,
            "expanded_tokens": sum(a["tokens"] for a in f.attachments)}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn, unescaped; placeholders are left out of the texts."""
    return [(unescape(role), unescape(_ATTACHED.sub("", text))) for role, text in _TURN.findall(formatted)]


def format_chats(messages: DataFrame) -> DataFrame:
    """Format messages (conv_id, turn, role, parts) into one row a conversation.

    Turns go by number; equal numbers, null ones first, go by role and parts, and
    repeated rows count each time. Null roles, texts and part lists are empty; a part
    of unknown kind counts as text. Only assistant turns are trained on.
    """
    turns = (messages.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", F.col("parts").cast(PARTS).alias("parts")))).alias("turns")))

    def each(frames):
        for frame in frames:
            rows = pd.DataFrame([format_turns(t) for t in frame["turns"]],
                                columns=["formatted", "loss", "attachments", "expanded_tokens"])
            rows.insert(0, "conv_id", frame["conv_id"].astype("Int64"))
            yield rows

    return turns.mapInPandas(each, CHAT_SCHEMA)


def digests(chats: DataFrame) -> DataFrame:
    """What each formatted conversation says when read back: turns and trained text, with digests."""
    def sha(text: str) -> str:
        return hashlib.sha256(text.encode(errors="surrogatepass")).hexdigest()

    def each(frames):
        for frame in frames:
            out = []
            for formatted, loss in zip(frame["formatted"], frame["loss"]):
                turns = read_turns(formatted)
                trained = "".join(unescape(_ATTACHED.sub("", formatted[s["start"]:s["end"]])) for s in loss)
                out.append((len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(trained), sha(trained),
                            len(formatted)))
            rows = pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
            rows.insert(0, "conv_id", frame["conv_id"].astype("Int64"))
            yield rows

    return chats.select("conv_id", "formatted", "loss").mapInPandas(
        each, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
