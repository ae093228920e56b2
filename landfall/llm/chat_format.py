"""Conversations rendered as training text that parses back exactly.

Grammar: ``<s>`` then turns.  An assistant turn is ``text</s>``; any other turn
is ``[INST]role\\ntext[/INST]``.  The parser ends a turn at every ``</s>`` and
``[/INST]``; other control strings inside a turn are errors.  A control string
inside a text gets a backslash behind its first character, one more if it
already has some, which the parser takes away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A control string, with any number of backslashes behind its first character.
_CONTROL = r"([<\\[])(\\\\*)(/?(?:s>|INST\\]))"
_ESCAPED = r"([<\\[])\\\\(\\\\*)(/?(?:s>|INST\\]))"

# The digests of every conversation in DuckDB, from a view ``conversations``.
CHAT_DIGESTS_SQL = """
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(coalesce(role, '') || chr(10) || coalesce(text, '') || chr(10), '' ORDER BY turn, role, text)) AS turns_sha256,
       coalesce(sum(length(text)) FILTER (WHERE role = 'assistant'), 0) AS loss_chars,
       sha256(coalesce(string_agg(coalesce(text, ''), '' ORDER BY turn, role, text) FILTER (WHERE role = 'assistant'), '')) AS loss_sha256
FROM conversations GROUP BY conv_id
"""


def _escape(text: str) -> str:
    return f"regexp_replace({text}, '{_CONTROL}', '$1\\\\\\\\$2$3')"


def _unescape(text: str) -> str:
    return f"regexp_replace({text}, '{_ESCAPED}', '$1$2$3')"


def _render(role: str, text: str) -> str:
    """One turn; roles are URL-encoded, which leaves plain names as they are."""
    return f"if({role} = 'assistant', {text} || '</s>', '[INST]' || url_encode({role}) || '\\n' || {text} || '[/INST]')"


def _pieces(formatted: str) -> str:
    """SQL for the turns of a text as they stand in it."""
    return f"filter(split(substring({formatted}, 4), '(?<=</s>|\\\\[/INST\\\\])', -1), p -> p <> '')"


def parsed_turns(formatted: str) -> str:
    """SQL for the turns (role, text) that the parser reads from a text."""
    asked = "substring(p, 7, char_length(p) - 13)"
    return (
        f"transform({_pieces(formatted)}, p -> if(endswith(p, '[/INST]'), "
        f"named_struct('role', url_decode(substring_index({asked}, '\\n', 1)), "
        f"'text', {_unescape(f"substring({asked}, locate('\\n', {asked}) + 1)")}), "
        f"named_struct('role', 'assistant', 'text', {_unescape('substring(p, 1, char_length(p) - 4)')})))"
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation, with the spans that bear loss.

    Each turn is first rendered as it stands and parsed back; where that does
    not give the same turn, its content is escaped and parsed back again, and a
    difference is an error.  Turns are ordered by
    ``turn``, ties by role and text, NULL first.  A NULL role or text is empty
    and repeated rows are turns of their own; a NULL ``conv_id`` is a
    conversation too.  An empty table gives an empty result and other columns
    are ignored.

    Returns ``conv_id``, ``n_turns``, ``formatted`` and ``loss_spans``: start
    (from 0) and length, in code points of ``formatted``, of every assistant
    text.
    """
    plain = _render("role", "text")
    source = "array(named_struct('role', role, 'text', text))"
    same = f"{parsed_turns(f"('<s>' || {plain})")} = {source} AND NOT text rlike '{_CONTROL}'"
    checked = (
        f"if(plain OR {parsed_turns("('<s>' || piece)")} = {source}, piece, "
        "raise_error('A turn does not parse back from its escaped text')) AS piece"
    )
    rows = (
        turns.selectExpr("conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text")
        .selectExpr("conv_id", "turn", "role", "text", f"{same} AS plain")
        .selectExpr("*", f"if(plain, text, {_escape('text')}) AS content")
        .selectExpr("*", f"{_render('role', 'content')} AS piece")
        .selectExpr("conv_id", "turn", "role", "text", "char_length(content) AS length", checked)
    )
    order = "PARTITION BY conv_id ORDER BY turn, role, text ROWS UNBOUNDED PRECEDING"
    placed = rows.selectExpr(
        "conv_id", "role", "length", "piece",
        f"row_number() OVER ({order.replace(' ROWS UNBOUNDED PRECEDING', '')}) AS place",
        f"3 + sum(char_length(piece)) OVER ({order}) - char_length(piece) AS start",
    )
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
        F.sort_array(F.expr("collect_list(if(role = 'assistant', struct(start, CAST(length AS BIGINT) AS length), NULL))")).alias("loss_spans"),
    )
    return whole.selectExpr(
        "conv_id", "CAST(size(pieces) AS BIGINT) AS n_turns",
        "'<s>' || array_join(transform(pieces, p -> p.piece), '') AS formatted", "loss_spans",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what the parser and the loss mask read from the output."""
    out = format_conversations(turns)
    # Each span starts an assistant turn; looked up there, not from the start of the whole text.
    said = f"filter({_pieces('formatted')}, p -> NOT endswith(p, '[/INST]'))"
    masked = f"zip_with({said}, loss_spans, (p, s) -> {_unescape('substring(p, 1, CAST(s.length AS INT))')})"
    out = out.selectExpr(
        "conv_id", "formatted", f"{parsed_turns('formatted')} AS turns", f"array_join({masked}, '') AS loss",
    )
    return out.selectExpr(
        "conv_id",
        "CAST(size(turns) AS BIGINT) AS n_turns",
        "sha2(array_join(transform(turns, t -> t.role || '\\n' || t.text || '\\n'), ''), 256) AS turns_sha256",
        "CAST(char_length(loss) AS BIGINT) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "CAST(char_length(formatted) AS BIGINT) AS formatted_chars",
    )
