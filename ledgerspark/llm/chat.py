"""Conversations from reply trees, formatted for supervised fine-tuning.

Messages refer to the message they answer. Self-joins enumerate every path
from a root to a leaf: each round doubles the reach of a pointer to an
ancestor, so a thread of n messages takes about log2(n) joins. Branches of a
tree are ranked by the mean score of their messages, and every chosen path
becomes one text in a template whose control strings no message can forge,
because control strings inside messages are escaped reversibly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import checkpoint_root

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Add a backslash inside every ``<|``, also where backslashes already stand there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Like ``escape``, and free of line breaks, which end the role in the template."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    """Undo ``escape_role``."""
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def threads(conversations: DataFrame) -> DataFrame:
    """Reply trees without branches from rows (conv_id, turn, role, text): each turn answers the one before.

    Equal turns stand in the order of role and text, and repeated rows stay.
    A NULL conv_id is a conversation of its own; NULL turns come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.select(F.col("conv_id").alias("tree_id"), "role", "text",
                                 F.row_number().over(order).cast("long").alias("node_id"))
            .withColumn("parent_id", F.when(F.col("node_id") > 1, F.col("node_id") - 1))
            .withColumn("score", F.lit(0.0)))


def reply_paths(nodes: DataFrame) -> DataFrame:
    """All root-to-leaf paths of ``nodes`` (tree, node_id, parent_id): rows (tree, leaf, node_id, up).

    ``up`` counts the steps from the leaf. Nodes whose parent is absent are
    roots. Nodes on or below a cycle of parents reach no root and have no path.
    """
    checkpoint_root(nodes.sparkSession)
    keys = nodes.select("tree", "node_id")
    known = keys.withColumnRenamed("node_id", "parent_id").withColumn("known", F.lit(True))
    pointers = (nodes.select("tree", "node_id", "parent_id").join(known, ["tree", "parent_id"], "left")
                .select("tree", "node_id", F.when(F.col("known"), F.col("parent_id")).alias("above")).checkpoint())
    most = keys.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    leaves = keys.join(pointers.select("tree", F.col("above").alias("node_id")).where("node_id IS NOT NULL").distinct(),
                       ["tree", "node_id"], "left_anti")

    reach, jumps = 1, [pointers]
    while reach < most and not jumps[-1].where("above IS NOT NULL").isEmpty():
        last = jumps[-1]
        further = last.select("tree", F.col("node_id").alias("above"), F.col("above").alias("next"))
        jumps.append(last.where("above IS NOT NULL").join(further, ["tree", "above"])
                     .select("tree", "node_id", F.col("next").alias("above")).checkpoint())
        reach *= 2
    # Whoever still has an ancestor after as many steps as the largest tree has nodes goes round in a circle.
    endless = jumps[-1].where("above IS NOT NULL").select("tree", "node_id") if reach >= most else None
    if endless is not None:
        leaves = leaves.join(endless, ["tree", "node_id"], "left_anti")

    paths = leaves.select("tree", F.col("node_id").alias("leaf"), "node_id", F.lit(0).cast("long").alias("up"))
    for k in reversed(range(len(jumps))):
        jump = jumps[k].where("above IS NOT NULL")
        further = paths.join(jump, ["tree", "node_id"]).select("tree", "leaf", F.col("above").alias("node_id"),
                                                               (F.col("up") + 2 ** k).alias("up"))
        paths = paths.unionByName(further).checkpoint()
    return paths


def format_conversations(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One formatted conversation per root-to-leaf path of every reply tree.

    ``messages`` has tree_id, node_id (unique in its tree; of repeated ids one
    row counts), parent_id, role, text and score; other columns are ignored.
    Returns tree_id, leaf_id, branch_rank (1 for the highest mean score, NULL
    scores counting as zero, ties by leaf), formatted, and loss_spans: the
    (start, length) in characters of every assistant text in ``formatted``,
    which are what a model is trained on. ``best`` keeps that many branches of
    a tree; None keeps all. NULL roles and texts count as empty. A NULL
    tree_id is a tree of its own, and no messages give no rows.
    """
    known = (messages.select("tree_id", "node_id", "parent_id", F.coalesce("role", F.lit("")).alias("role"),
                             F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
             # A key that is never NULL, so that joins keep the tree without an id.
             .withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("tree_id").cast("string")), F.lit("")))
             .dropDuplicates(["tree", "node_id"]))
    paths = reply_paths(known.select("tree", "node_id", "parent_id"))
    branch = ["tree", "leaf"]
    head = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n"))
    body = escape(F.col("text"))
    turns = (paths.join(known, ["tree", "node_id"])
             .select("tree_id", *branch, "up", "score", F.length(head).alias("head"), F.length(body).alias("body"),
                     (F.col("role") == TRAINED_ROLE).alias("trained"), F.concat(head, body, F.lit(END)).alias("turn")))
    so_far = Window.partitionBy(*branch).orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("at", F.coalesce(F.sum(F.length("turn")).over(so_far), F.lit(0)))
    lines = (placed.groupBy(*branch)
             .agg(F.first("tree_id").alias("tree_id"), F.avg("score").alias("score"),
                  F.sort_array(F.collect_list(F.struct("at", "head", "body", "trained", "turn"))).alias("turns")))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    ranked = lines.withColumn("branch_rank", rank)
    if best is not None:
        ranked = ranked.where(F.col("branch_rank") <= best)
    spans = F.transform(F.filter("turns", lambda t: t["trained"]),
                        lambda t: F.struct((t["at"] + t["head"]).alias("start"), t["body"].alias("length")))
    return ranked.select("tree_id", F.col("leaf").alias("leaf_id"), "branch_rank",
                         F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
                         spans.alias("loss_spans"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    whole = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part):
        line_end = F.instr(part, "\n")
        return F.struct(unescape_role(F.substring(part, F.lit(len(START) + 1), line_end - len(START) - 1)).alias("role"),
                        unescape(F.substring(part, line_end + 1, F.length(part))).alias("text"))

    return F.transform(whole, turn)


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Format all ``conversations`` (conv_id, turn, role, text) and digest what can be read back.

    Returns per conversation its turns and the text under the loss mask, both
    decoded from the formatted text, as counts and SHA-256 digests.
    """
    read = (format_conversations(threads(conversations))
            .select("tree_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
                    F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(
                        F.col("formatted"), (s["start"] + 1).cast("int"), s["length"]))), "").alias("trained")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"), F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
