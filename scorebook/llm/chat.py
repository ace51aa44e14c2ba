"""Format conversations with typed content parts as training texts.

A turn's content is a list of parts: text, images, audio, documents. A visitor
turns each part into characters of the formatted text: texts are escaped, and
attachments leave a placeholder, in order, while their references and the
tokens that the model puts in their place are recorded beside the text.

A turn is written as ``<|im_start|>role``, a line break, its content and
``<|im_end|>`` with a line break. Nothing in a text can be taken for such a
control string: wherever ``<`` and ``|`` meet, a backslash goes between them,
and one more where there are some already.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
PART = "struct<kind:string,text:string,reference:string,width:int,height:int,seconds:double,pages:int>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


class Flattener:
    """Visits content parts: one method for each kind.

    A visit gives (text, kind, reference, tokens): the characters written and,
    for attachments, what they refer to and how many tokens take their place.
    """

    def __init__(self, patch: int = 28, audio_tokens_a_second: float = 25.0, tokens_a_page: int = 1024):
        self.patch, self.audio_tokens_a_second, self.tokens_a_page = patch, audio_tokens_a_second, tokens_a_page
        self.visits = {"image": self.visit_image, "audio": self.visit_audio, "document": self.visit_document}

    def visit(self, part: Column) -> Column:
        """The visit that fits the part's kind; other kinds are texts."""
        visited = None
        for kind, visit in self.visits.items():
            visited = (F if visited is None else visited).when(part["kind"] == kind, visit(part))
        return visited.otherwise(self.visit_text(part))

    def visit_text(self, part: Column) -> Column:
        return self._flat(escaped(F.coalesce(part["text"], F.lit(""))), None, part["reference"], F.lit(0))

    def visit_image(self, part: Column) -> Column:
        """One token for each patch of the image, begun ones included."""
        patches = F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch)
        return self._flat(F.lit("<|image|>"), "image", part["reference"], patches)

    def visit_audio(self, part: Column) -> Column:
        return self._flat(F.lit("<|audio|>"), "audio", part["reference"], F.ceil(part["seconds"] * self.audio_tokens_a_second))

    def visit_document(self, part: Column) -> Column:
        return self._flat(F.lit("<|document|>"), "document", part["reference"], part["pages"] * self.tokens_a_page)

    def _flat(self, text: Column, kind: str | None, reference: Column, tokens: Column) -> Column:
        # An attachment of unknown size still takes the place of one token.
        tokens = F.greatest(F.coalesce(tokens, F.lit(0)).cast("bigint"), F.lit(0 if kind is None else 1).cast("bigint"))
        return F.struct(text.alias("text"), F.lit(kind).cast("string").alias("kind"), reference.alias("reference"), tokens.alias("tokens"))


def text_part(text: Column | str) -> Column:
    """A turn's content that is one text."""
    empty = F.from_json(F.lit("{}"), PART)
    return F.array(empty.withField("kind", F.lit("text")).withField("text", F.col(text) if isinstance(text, str) else text))


def format_conversations(turns: DataFrame, flattener: Flattener | None = None, learned_role: str = "assistant") -> DataFrame:
    """One training text per conversation of ``turns`` (conv_id, turn, role,
    parts: a list of ``PART``).

    Returns ``conv_id``, ``formatted``, ``mask`` and ``attachments``. The mask
    lists runs of characters of the formatted text in order, as (length,
    learned): the content of each turn by ``learned_role`` is learned, once,
    and nothing else. Attachments are (kind, reference, tokens) in the order
    of their placeholders.

    Turns go by number, null first; equal numbers by role and content, so
    reruns agree; repeated rows count again. Null roles, contents and texts
    are empty. A null ``conv_id`` is one conversation. Other columns are
    ignored. A conversation ends up as one value, so it must fit a row; turns
    are formatted before they are gathered.
    """
    flattener = flattener or Flattener()
    flat = F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), flattener.visit)
    # Roles are encoded like a form field, which leaves plain names alone.
    role = F.url_encode(F.coalesce("role", F.lit("")))
    shown = turns.select("conv_id", "turn", role.alias("role"), flat.alias("flat")).select(
        "conv_id", "turn", "role", F.array_join(F.transform("flat", lambda p: p["text"]), "").alias("content"),
        F.transform(F.filter("flat", lambda p: p["kind"].isNotNull()), lambda p: p.dropFields("text")).alias("attachments"))
    gathered = shown.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", "role", "content", "attachments"))).alias("turns"))

    def runs(turn: Column) -> Column:
        run = lambda length, learned: F.struct(length.cast("bigint").alias("length"), F.lit(learned).alias("learned"))
        head, content, end = F.length(turn["role"]) + len(START) + 1, F.length(turn["content"]), len(END)
        return (F.when(turn["role"] == learned_role, F.array(run(head, False), run(content, True), run(F.lit(end), False)))
                .otherwise(F.array(run(head + content + end, False))))

    written = F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["content"], F.lit(END)))
    return gathered.select("conv_id", F.array_join(written, "").alias("formatted"),
                           F.flatten(F.transform("turns", runs)).alias("mask"),
                           F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"))


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted text again, as (role, text). Placeholders stay
    in the text."""
    def turn(written: Column) -> Column:
        body = F.substring(written, F.lit(len(START) + 1), F.length(written))
        role = F.substring_index(body, "\n", 1)
        return F.struct(F.url_decode(role).alias("role"),
                        unescaped(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))

    written = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), turn)


@F.arrow_udf(T.ArrayType(T.StringType()))
def _learned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for formatted, masks in batches:
        found = []
        for text, mask in zip(formatted, masks):
            text, at, own = text.as_py(), 0, []
            for run in mask.as_py():
                if run["learned"]:
                    own.append(text[at:at + run["length"]])
                at += run["length"]
            found.append(own)
        yield pa.array(found, pa.list_(pa.string()))


def learned_texts(formatted: Column | str, mask: Column | str) -> Column:
    """What the mask marks as learned, one text for each run, as it was before
    formatting."""
    return F.transform(_learned(formatted, mask), unescaped)
