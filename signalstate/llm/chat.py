"""Encode conversations as token ids with a loss mask, and decode them again.

Each turn is rendered as ``<turn>`` role ``<text>`` text ``</turn>``. Roles and texts are tokenized
separately and the markers are inserted as reserved ids, so no token spans a marker and content can
never produce one. Marker strings inside content are also escaped, which keeps the rendered text as
unambiguous as the ids.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, floor, lit, replace

from signalstate.llm.frames import sanitize_text
from signalstate.llm.kernels.arrays import lengths_to_bounds, list_array, concat_ranges
from signalstate.llm.tasks import MAX_BATCH_BYTES, Columns, map_stream, split_batch
from signalstate.llm.tokenizer import Encoder, Vocabulary

_ESCAPE = "\\"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_DIGEST_COLUMNS = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_tokens long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn markers and the roles whose text is included in the training loss.

    The markers use the first three ids after the vocabulary. With ``train_on_end``, the loss also
    covers the end marker of each trained turn, which teaches the model to stop.
    """

    markers: tuple[str, str, str] = ("<turn>", "<text>", "</turn>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self) -> None:
        prefixes = {marker[:1] for marker in self.markers} | {_ESCAPE}
        if any(
            len(m) < 2 or m[0] == _ESCAPE or prefixes & set(m[1:]) for m in self.markers
        ):
            raise ValueError(
                "Markers need two characters, the first of them inside no marker"
            )

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each marker string."""
        escaped = replace(text, lit(_ESCAPE), lit(2 * _ESCAPE))
        for marker in self.markers:
            escaped = replace(
                escaped, lit(marker), lit(marker[0] + _ESCAPE + marker[1:])
            )
        return escaped

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape` to restore the original text."""
        return _ESCAPED.sub(r"\1", text)


def format_chats(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 256,
) -> DataFrame:
    """Build training examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``part``, ``n_turns``, ``input_ids`` and ``loss_mask``. A typical
    conversation fits in one row. Longer ones are split across rows, to be read in ``part`` order,
    so that no task or row has to hold the entire conversation.

    Turns are ordered by number (nulls last), then by role and text; duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    turn_bucket = coalesce(floor(col("turn") / turns_per_row), lit(2**63 - 1))
    bucketed_df = turns_df.select(
        "conv_id",
        turn_bucket.alias("stretch"),
        "turn",
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    sorted_df = bucketed_df.repartition("conv_id", "stretch").sortWithinPartitions(
        "conv_id", "stretch", asc_nulls_last("turn"), "role", "text"
    )
    escaped_df = sorted_df.select(
        "conv_id",
        "stretch",
        col("role").isin(*template.trained_roles).alias("trained"),
        *(template.escape(col(name)).alias(name) for name in ("role", "text")),
    )
    schema = (
        f"{_id_column_ddl(turns_df)}, part struct<stretch: long, piece: long>, n_turns int, "
        "input_ids array<int>, loss_mask array<boolean>"
    )
    return map_stream(
        escaped_df, partial(_format, vocabulary, template, turns_per_row), schema
    )


def digest_chats(
    formatted_df: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode each conversation from only its ids and mask, and compute digests for auditing.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask, and
    ``formatted_chars`` is the length of the rendered text including markers. Hashing is
    order-dependent, so a conversation's parts are streamed through one task, a row at a time.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    schema = f"{_id_column_ddl(formatted_df)}, {_DIGEST_COLUMNS}"
    return map_stream(sorted_df, partial(_digest, vocabulary, template), schema)


def read_turns(
    ids: np.ndarray, mask: np.ndarray, encoder: Encoder
) -> Iterator[tuple[str, str, str]]:
    """Yield each turn's role, text and text selected by the loss mask, all still escaped."""
    for start, separator, end in np.flatnonzero(ids >= encoder.size).reshape(-1, 3):
        text_ids = ids[separator + 1 : end]
        text_mask = mask[separator + 1 : end]
        text = encoder.decode(text_ids)
        loss_text = text if text_mask.all() else encoder.decode(text_ids[text_mask])
        yield encoder.decode(ids[start + 1 : separator]), text, loss_text


def _id_column_ddl(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"


def _encode_turns(
    turns: pa.RecordBatch, encoder: Encoder, template: ChatTemplate
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Return each turn's key, ids and mask. Token offsets are prefix sums of segment lengths."""
    (roles, role_bounds), (texts, text_bounds) = map(
        encoder.encode, (turns["role"], turns["text"])
    )
    ones = np.ones(len(turns), np.int64)
    lengths = np.column_stack(
        [ones, np.diff(role_bounds), ones, np.diff(text_bounds), ones]
    )
    bounds = lengths_to_bounds(lengths.ravel())
    start_pos, role_pos, sep_pos, text_pos, end_pos = (
        bounds[:-1].reshape(lengths.shape).T
    )

    ids = np.empty(bounds[-1], np.int32)
    ids[concat_ranges(role_pos, sep_pos - role_pos)] = roles
    ids[concat_ranges(text_pos, end_pos - text_pos)] = texts
    for marker_id, positions in enumerate(
        (start_pos, sep_pos, end_pos), start=encoder.size
    ):
        ids[positions] = marker_id

    is_trained = turns["trained"].to_numpy(zero_copy_only=False)
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[text_pos[is_trained]] += 1
    mask_deltas[end_pos[is_trained] + template.train_on_end] -= 1
    mask = np.cumsum(mask_deltas[:-1]) > 0
    keys = zip(turns["conv_id"].to_pylist(), turns["stretch"].to_pylist())
    return zip(keys, np.split(ids, start_pos[1:]), np.split(mask, start_pos[1:]))


def _format(
    vocabulary: Vocabulary,
    template: ChatTemplate,
    turns_per_row: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    encoded_turns = (
        turn
        for batch in batches
        for sub_batch in split_batch(batch, MAX_BATCH_BYTES)
        for turn in _encode_turns(sub_batch, vocabulary.encoder(), template)
    )
    for (conv_id, turn_bucket), turns in groupby(encoded_turns, itemgetter(0)):
        chunk_index = 0
        while chunk := list(islice(turns, turns_per_row)):
            _, ids, masks = zip(*chunk)
            bounds = np.array([0, sum(map(len, ids))])
            yield {
                "conv_id": [conv_id],
                "part": [(turn_bucket, chunk_index)],
                "n_turns": [len(chunk)],
                "input_ids": list_array(np.concatenate(ids), bounds),
                "loss_mask": list_array(np.concatenate(masks), bounds),
            }
            chunk_index += 1


def _digest(
    vocabulary: Vocabulary, template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["conv_id"].to_pylist(), batch["input_ids"], batch["loss_mask"]
        )
    )
    marker_chars = sum(map(len, template.markers))
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = n_tokens = 0
        for _, *list_scalars in parts:
            ids, mask = (
                scalar.values.to_numpy(zero_copy_only=False) for scalar in list_scalars
            )
            n_tokens += len(ids)
            for role, text, escaped_loss_text in read_turns(
                ids, mask, vocabulary.encoder()
            ):
                loss_text = template.unescape(escaped_loss_text)
                turns_hash.update(template.unescape(f"{role}\n{text}\n").encode())
                loss_hash.update(loss_text.encode())
                n_turns += 1
                loss_chars += len(loss_text)
                formatted_chars += marker_chars + len(role) + len(text)
        yield {
            "conv_id": [conv_id],
            "n_turns": [n_turns],
            "turns_sha256": [turns_hash.hexdigest()],
            "loss_chars": [loss_chars],
            "loss_sha256": [loss_hash.hexdigest()],
            "formatted_chars": [formatted_chars],
            "n_tokens": [n_tokens],
        }
