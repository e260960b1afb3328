"""Format reply trees as conversations for training a chat model.

Messages form trees: each names the message it replies to. Every path from a root to a leaf is a
possible conversation. Paths are enumerated by doubling self-joins (a message's parent, then the
parent's parent, then four steps up, ...), so a thread of any depth takes few joins. Branches are
ranked by the mean score of their messages, and each chosen path becomes one text.

The template marks each message by its role:

    <<SYS>> text <</SYS>>    [INST] text [/INST]    <s> text </s>    <<ROLE 6A6F62>> text <</ROLE>>

for system, user, assistant and any other role (its name in hexadecimal UTF-8). A marker inside a
text gets a backslash after its first character, and one more if it has some already, so no text
can imitate the template and reading back restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysentry.session import stored

_OPENED = {"system": "<<SYS>>", "user": "[INST]", "assistant": "<s>"}
_CLOSED = {"system": "<</SYS>>", "user": "[/INST]", "assistant": "</s>"}
_MARKER = r"</?SYS>>|/?INST\]|/?s>|<ROLE [0-9A-F]*>>|</ROLE>>"
_SEGMENT = r"(?s)(<<SYS>>|\[INST\]|<s>|<<ROLE [0-9A-F]*>>) (.*?) (?:<</SYS>>|\[/INST\]|</s>|<</ROLE>>)"


def escaped(text: Column) -> Column:
    """``text`` with every marker of the template made harmless."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_MARKER})", r"$1$2\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\(?={_MARKER})", "$1$2")


def formatted_message(role: Column, text: Column) -> Column:
    other = F.hex(F.coalesce(role, F.lit("")).cast("binary"))
    opened = F.concat(F.lit("<<ROLE "), other, F.lit(">>"))
    closed = F.lit("<</ROLE>>")
    for name in _OPENED:
        opened = F.when(role == name, _OPENED[name]).otherwise(opened)
        closed = F.when(role == name, _CLOSED[name]).otherwise(closed)
    return F.concat(opened, F.lit(" "), escaped(F.coalesce(text, F.lit(""))), F.lit(" "), closed)


def branch_paths(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf, node, distance): every message on the path from each leaf up to its root.

    ``messages`` has tree_id, node and parent (null for a root); a node appears once in its tree.
    Messages whose parent is missing count as roots, and so does the smallest message of a reply
    cycle. Each round doubles the distance covered.
    """
    links = stored(messages.select("tree_id", "node", "parent"), "reply-links")
    answered = links.select("tree_id", F.col("parent").alias("node")).filter("node is not null").distinct()
    paths = links.join(answered, ["tree_id", "node"], "left_anti").select("tree_id", F.col("node").alias("leaf"), "node", F.lit(0).alias("distance"))
    nodes = links.select("tree_id", F.col("node").alias("parent"))
    jumps = links.join(nodes, ["tree_id", "parent"]).select("tree_id", "node", F.col("parent").alias("up"), F.col("parent").alias("least"))
    most = links.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while True:
        jumps = stored(jumps, "reply-jumps")
        if jumps.isEmpty():
            return paths
        if step > most:
            # Only cycles go on for longer than a tree has messages, and every end of such a way lies in one.
            inside = jumps.select("tree_id", F.col("up").alias("node")).distinct()
            roots = jumps.join(inside, ["tree_id", "node"]).filter("node = least").select("tree_id", "node", F.lit(True).alias("is_root"))
            opened = links.join(roots, ["tree_id", "node"], "left")
            return branch_paths(opened.select("tree_id", "node", F.when(F.col("is_root").isNull(), F.col("parent")).alias("parent")))
        higher = paths.join(jumps, ["tree_id", "node"]).select("tree_id", "leaf", F.col("up").alias("node"), (F.col("distance") + step).alias("distance"))
        paths = stored(paths.unionByName(higher), "reply-paths")
        onward = jumps.select("tree_id", F.col("node").alias("up"), F.col("up").alias("next"), F.col("least").alias("later"))
        jumps = jumps.join(onward, ["tree_id", "up"]).select("tree_id", "node", F.col("next").alias("up"), F.least("least", "later").alias("least"))
        step *= 2


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of each tree, each as one formatted conversation.

    ``messages``: tree_id, node, parent, role, text, score (null counts as 0). Returns tree_id,
    branch_rank (1 is best; ties go to the smaller leaf), leaf, formatted. Null texts are empty.
    """
    paths = branch_paths(messages)
    said = messages.select("tree_id", "node", formatted_message(F.col("role"), F.col("text")).alias("said"), F.coalesce("score", F.lit(0.0)).alias("score"))
    ranked = paths.join(said.select("tree_id", "node", "score"), ["tree_id", "node"]).groupBy("tree_id", "leaf").agg(F.avg("score").alias("score"))
    # The best few leaves of a tree come from a bounded aggregate, not from sorting all its branches.
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("rank_score"), "leaf"))), 1, branches)
    if branches == 1:
        best = F.array(F.min(F.struct((-F.col("score")).alias("rank_score"), "leaf")))
    chosen = ranked.groupBy("tree_id").agg(best.alias("best")).select("tree_id", F.posexplode("best").alias("place", "top")).select("tree_id", F.col("top.leaf").alias("leaf"), (F.col("place") + 1).alias("branch_rank"))
    turns = paths.join(chosen, ["tree_id", "leaf"]).join(said, ["tree_id", "node"])
    in_order = F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("depth"), "said")))
    return turns.groupBy("tree_id", "leaf", "branch_rank").agg(F.array_join(F.transform(in_order, lambda t: t["said"]), "\n").alias("formatted"))


def read_messages(formatted: Column) -> Column:
    """The messages of a formatted conversation: array of (role, text), texts unescaped."""
    opened, texts = F.regexp_extract_all(formatted, F.lit(_SEGMENT), F.lit(1)), F.regexp_extract_all(formatted, F.lit(_SEGMENT), F.lit(2))

    def message(mark: Column, text: Column) -> Column:
        role = F.decode(F.unhex(F.regexp_extract(mark, "ROLE ([0-9A-F]*)", 1)), "UTF-8")
        for name, known in _OPENED.items():
            role = F.when(mark == known, name).otherwise(role)
        return F.struct(role.alias("role"), unescaped(text).alias("text"))

    return F.zip_with(opened, texts, message)


def loss_text(messages: Column) -> Column:
    """All text a model learns to produce: the assistant's messages, in order, with nothing between."""
    return F.array_join(F.transform(F.filter(messages, lambda m: m["role"] == "assistant"), lambda m: m["text"]), "")


def threads(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees with one branch each.

    Rows follow each other by turn, then role and text; a null turn comes first. Rows that are equal
    throughout stay separate messages.
    """
    keys = [F.col("turn"), F.col("role"), F.col("text")]
    listed = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*keys))).alias("turns"))
    rows = listed.select("conv_id", F.posexplode("turns").alias("node", "said"))
    return rows.select(F.col("conv_id").alias("tree_id"), "node", F.when(F.col("node") > 0, F.col("node") - 1).alias("parent"), "said.role", "said.text", F.lit(0.0).alias("score"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation formatted, and digests of what reading the result back gives.

    Rows without a conv_id are one conversation.
    """
    # Within a structure, missing ids equal each other.
    trees = threads(conversations).withColumn("tree_id", F.struct(F.col("tree_id").alias("conv_id")))
    texts = format_trees(trees).select("tree_id.conv_id", "formatted")
    back = texts.withColumn("messages", read_messages(F.col("formatted"))).withColumn("loss", loss_text(F.col("messages")))
    turns = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("messages").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "formatted",
    )
