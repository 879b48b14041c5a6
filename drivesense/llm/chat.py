"""Chat formatting that can be read back without loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that mean something to common chat templates; none may stand in a turn's own text.
CONTROL_STRINGS = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")
TRAINED_ROLE = "assistant"


def _quoted(text: str) -> str:
    return "".join("\\" + c if c in "\\^$.|?*+()[]{}" else c for c in text)


_RAW = "|".join(map(_quoted, CONTROL_STRINGS))
_TAILS = "|".join(_quoted(x[1:]) for x in CONTROL_STRINGS)


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string, escaped ones included."""
    return F.regexp_replace(text, f"([<\\[])(\\\\*)({_TAILS})", "$1\\\\$2$3")


def unescape(text: Column) -> Column:
    """Take one backslash out of every escaped control string: the inverse of :func:`escape`."""
    return F.regexp_replace(text, f"([<\\[])\\\\(\\\\*)({_TAILS})", "$1$2$3")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(SEPARATOR), text, F.lit(END))


def _read_turn(piece: Column) -> Column:
    """The role and text of a turn without its end mark; null unless it follows the grammar."""
    parts = F.split(F.substring(piece, len(START) + 1, 2147483647), _quoted(SEPARATOR), -1)
    legal = (piece.startswith(START) & (F.size(parts) == 2)
             & ~F.get(parts, F.lit(0)).rlike(_RAW) & ~F.get(parts, F.lit(1)).rlike(_RAW))
    return F.when(legal, F.struct(unescape(F.get(parts, F.lit(0))).alias("role"), unescape(F.get(parts, F.lit(1))).alias("text")))


def read_conversation(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    pieces = F.split(formatted, _quoted(END), -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), _read_turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every conversation as one string with a loss mask over the assistant's texts.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn.
    Each turn is rendered plainly and parsed again. Where that doesn't give back
    its role and text, because they hold control strings or escapes, both are
    escaped, which the parser undoes.

    Returns one row per conversation: ``conv_id``, ``formatted``, ``loss_spans``,
    the (start, end) of each assistant text in code points, end exclusive, and
    ``loss_bytes``, the same in bytes of UTF-8. Null roles and texts count as empty. Turns that share a number are
    ordered by role and text, those without one come first, and repeated rows
    are repeated turns. Rows with a null conv_id form one conversation. No rows
    give no rows. Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = _render(F.col("role"), F.col("text"))
    read = _read_turn(F.substring(plain, F.lit(1), F.length(plain) - len(END)))
    same = F.coalesce((read["role"] == F.col("role")) & (read["text"] == F.col("text")), F.lit(False))
    rows = rows.withColumn("same", same)
    shown = [F.when(F.col("same"), F.col(c)).otherwise(escape(F.col(c))) for c in ("role", "text")]
    rows = rows.select("conv_id", "turn", "role", "text", _render(*shown).alias("shown"), shown[1].alias("inner"))
    # Every turn ends where the lengths of all turns so far add up to.
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("conv_id", F.struct(
        F.sum(F.length("shown")).over(so_far).alias("end"), F.sum(F.octet_length("shown")).over(so_far).alias("last_byte"),
        (F.col("role") == TRAINED_ROLE).alias("trained"), "shown", F.length("inner").alias("n_text"), F.octet_length("inner").alias("n_bytes")).alias("line"))
    lines = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("line")).alias("lines"))

    def spans(end: str, size: str) -> Column:
        """Where the assistant's texts lie: right before the end marks of their turns."""
        return F.transform(F.filter("lines", lambda line: line["trained"]), lambda line: F.struct(
            (line[end] - len(END) - line[size]).cast("int").alias("start"), (line[end] - len(END)).cast("int").alias("end")))

    return lines.select("conv_id", F.array_join(F.transform("lines", lambda line: line["shown"]), "").alias("formatted"),
                        spans("end", "n_text").alias("loss_spans"), spans("last_byte", "n_bytes").alias("loss_bytes"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe what reading the result back gives, one row per conversation."""
    read = format_conversations(turns).withColumn("turns", read_conversation(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    # Bytes can be cut out anywhere at once; characters would be counted from the start for every text.
    cut = F.transform(F.array(F.col("formatted").cast("binary")), lambda whole: F.transform("loss_bytes", lambda s: unescape(
        F.substring(whole, s["start"] + 1, s["end"] - s["start"]).cast("string"))))
    learned = F.array_join(F.get(cut, F.lit(0)), "")
    return read.withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
