"""Conversations from messages that quote one another, with Spark's own functions only.

A reply holds what it answers as quoted lines, each nested one level deeper than in
the message it comes from. The words of each level are hashed and looked up among the
messages' own words and quotes, the longest common history first. Replies that quote
only parts are looked up by their quoted lines and paragraphs, the rarest first. This
gives every reply its parent; following parents up to their start gives conversations,
without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wildedge.storage import stored

MARKS = r"^((?:[ \t]*>)*)[ \t]?"
INTRODUCES = r"^.{0,200}\b(wrote|writes|schrieb|écrit|escribió)\s*:\s*$"


def fingerprint(text: Column) -> Column:
    """Hash of a passage that ignores case, white space and punctuation; null without words."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "")
    return F.when(plain != "", F.unhex(F.md5(plain)))


def levels(messages: DataFrame) -> DataFrame:
    """``messages`` with what each says at each number of quote marks, as an array ``said`` in place of its text.

    It has depth and print, a hash of the words, and for the own and the first quoted
    words also text: deeper ones are only compared, and each message repeats them all.
    """
    lines = F.transform(F.split("text", r"\r?\n"), lambda line, at: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"[^>]", "")).alias("depth"), at.alias("at"),
        F.regexp_replace(line, MARKS, "").alias("line")))
    lines = F.array_sort(F.filter(lines, lambda x: ~x["line"].rlike(INTRODUCES)))
    rest = [c for c in messages.columns if c != "text"]
    # exploded as a whole, the lines are split and sorted once, and not anew for every depth
    split = messages.select(*rest, F.explode_outer(F.array(lines)).alias("lines"))
    first = F.filter(F.transform("lines", lambda x, i: F.when((i == 0) | (x["depth"] != F.get(F.col("lines.depth"), i - 1)), i + 1)),
                     lambda i: i.isNotNull())
    split = split.select(*rest, "lines", F.explode_outer(F.array(first)).alias("first"))
    texts = F.transform("first", lambda i, k: F.struct(
        F.element_at("lines", i)["depth"].alias("depth"), F.array_join(F.transform(F.slice(
            "lines", i, F.coalesce(F.get("first", k + 1), F.size("lines") + 1) - i), lambda x: x["line"]), "\n").alias("text")))
    said = F.transform("texts", lambda x: F.struct(x["depth"].alias("depth"), fingerprint(x["text"]).alias("print"),
                                                   F.when(x["depth"] < 2, x["text"]).alias("text")))
    return split.select(*rest, F.explode_outer(F.array(texts)).alias("texts")).select(*rest, said.alias("said"))


def histories(said: DataFrame, start: int) -> DataFrame:
    """Hashes of what messages say from depth ``start`` on: message_id, length, history.

    ``said`` has message_id, depth and print. There is one history for one level, one for
    two, and so on, and one more that also ends where the message does. Messages without
    words at the first of these depths have none.
    """
    own = Window.partitionBy("message_id")
    so_far = own.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.col("depth") - start
    marks = said.where(F.col("depth") >= start).select(
        "message_id", "depth", F.row_number().over(own.orderBy("depth")).alias("length"),
        (F.lead("depth").over(own.orderBy("depth")).isNull()).alias("last"), F.min("depth").over(so_far).alias("first"),
        F.bit_xor(F.xxhash64(place, "print")).over(so_far).alias("x"), F.bit_xor(F.xxhash64("print", place)).over(so_far).alias("y"))
    ends = F.when(F.col("last"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return marks.where(F.col("first") == start).select("message_id", "length", "x", "y", F.explode(ends).alias("end")).select(
        "message_id", (F.col("length") + F.col("end")).alias("length"), F.struct("x", "y", "end").alias("history"))


def passages(text: Column) -> Column:
    """Distinct hashes of the lines and paragraphs of a text."""
    parts = F.transform(F.concat(F.split(text, "\n"), F.split(text, r"\n\s*\n")), fingerprint)
    return F.array_distinct(F.filter(parts, lambda part: part.isNotNull()))


def by_history(said: DataFrame) -> DataFrame:
    """Parents that say, and quote in turn, what replies quote: message_id, parent_id.

    Most replies quote all that their parent holds, so whole histories are looked up
    first, one for each message, and single levels only for the replies left.
    """
    whole = F.col("history.end") == 1
    known, asked = histories(said, 0), histories(said, 1)
    found = stored(_parents(asked.where(whole), known.where(whole)), "whole")
    return found.unionAll(_parents(asked.join(found, "message_id", "left_anti"), known))


def _parents(asked: DataFrame, known: DataFrame) -> DataFrame:
    """For each message in ``asked``, the smallest other one in ``known`` with the longest of its histories."""
    known = known.groupBy("history").agg(F.min("message_id").alias("parent_id"))
    return asked.join(known, "history").where("parent_id <> message_id").groupBy("message_id").agg(
        F.max_by("parent_id", "length").alias("parent_id"))


def by_passages(said: DataFrame, replies: DataFrame) -> DataFrame:
    """Parents that have lines and paragraphs that ``replies`` quote: message_id, parent_id.

    Both frames have message_id and text. If a reply quotes passages that one message
    alone has, the message with most of these is its parent. Else, of the messages with
    the rarest passage that it quotes, those stay that have the next rarest too, and so on;
    a passage that none of them has is passed over. Passages that the reply also says
    itself do not count. Of equal messages the smallest is the parent.

    Replies that quote the same passages are looked up together, messages with the same
    passages count as the smallest of them, and a search ends when one message is left.
    So a passage that very many messages have is never joined with all replies that quote it.
    """
    asked = replies.select("message_id", F.explode(passages(F.col("text"))).alias("passage"))
    asked = stored(asked.join(said.select("message_id", F.explode(passages(F.col("text"))).alias("passage")),
                              ["message_id", "passage"], "left_anti"), "quoted")
    held = said.select("message_id", F.explode(passages(F.col("text"))).alias("passage")).join(
        asked.select("passage").distinct(), "passage", "left_semi")
    alike = held.groupBy("message_id").agg(F.array_sort(F.collect_list("passage")).alias("all")).groupBy("all").agg(
        F.min("message_id").alias("message_id"))
    held = stored(alike.select("message_id", F.explode("all").alias("passage")), "passages")
    known = stored(asked.join(held.groupBy("passage").agg(F.count("*").alias("n"), F.min("message_id").alias("parent_id")), "passage"), "known")
    votes = known.where("n = 1").groupBy("message_id", "parent_id").agg(F.count("*").alias("votes"))
    clear = stored(votes.groupBy("message_id").agg(F.max_by("parent_id", F.struct("votes", -F.col("parent_id"))).alias("parent_id")), "clear")
    order = F.transform(F.array_sort(F.collect_list(F.struct("n", "passage"))), lambda x: x["passage"])
    quoted = stored(known.join(clear, "message_id", "left_anti").groupBy("message_id").agg(order.alias("order")), "orders")
    found = _narrowed(quoted.select("order").distinct(), held)
    return clear.unionAll(quoted.join(found, "order").select("message_id", "parent_id"))


def _narrowed(orders: DataFrame, held: DataFrame) -> DataFrame:
    """The smallest message left for each order of passages: order, parent_id."""
    state = F.md5(F.concat("state", F.hex("next")))
    todo = orders.select("order", F.lit(1).alias("at"), F.hex(F.col("order")[0]).alias("state"))
    left = stored(held.select(F.hex("passage").alias("state"), "message_id").join(todo.select("state").distinct(), "state", "left_semi"), "left")
    done = None
    while True:
        sizes = left.groupBy("state").agg(F.count("*").alias("n"), F.min("message_id").alias("parent_id"))
        todo = stored(todo.join(sizes, "state").withColumn("next", F.when(F.col("n") > 1, F.get("order", "at"))), "searches")
        ended = todo.where("next is null").select("order", "parent_id")
        done = ended if done is None else done.unionAll(ended)
        todo = todo.where("next is not null").select("order", "at", "state", "next")
        if todo.isEmpty():
            return done
        tries = todo.select("state", "next").distinct()
        hits = stored(left.join(held.withColumnRenamed("passage", "next"), "message_id").join(tries, ["state", "next"]).select(
            "state", "next", state.alias("new"), "message_id"), "hits")
        todo = stored(todo.join(hits.select("state", "next", "new").distinct(), ["state", "next"], "left").select(
            "order", (F.col("at") + 1).alias("at"), F.coalesce("new", "state").alias("state")), "searches")
        left = stored(hits.select(F.col("new").alias("state"), "message_id").unionAll(left.select("state", "message_id")).join(
            todo.select("state").distinct(), "state", "left_semi"), "left")


def thread(messages: DataFrame) -> DataFrame:
    """Order messages into conversations by what they quote.

    ``messages`` has message_id, role and text. Returns one row per message:
    conversation_id (the message_id that starts it), depth (replies from there),
    message_id, parent_id (null at the start), role and text without quotes.

    A reply's parent has the quoted words as its own; if several have, the one that
    shares most levels of quotes below them, and then the smallest message_id. If none
    has, it is the message with most of the quoted lines and paragraphs that no other has,
    or else one with the rarest of them together. A message whose quotes match none starts
    a conversation, as do messages that quote each other in a circle: the smallest of them
    is its start. Null texts quote nothing. Messages that repeat a message_id are one
    message, of which one row is kept.
    """
    given = messages.select(F.col("message_id").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    one = stored(levels(given).groupBy("message_id").agg(F.min(F.struct("role", "said")).alias("m")).select("message_id", "m.*"), "messages")
    said = one.select("message_id", F.inline("said"))
    whole = stored(by_history(said.where("print is not null")), "whole")
    own = said.where("depth = 0").select("message_id", "text")
    rest = said.where("depth = 1 and print is not null").select("message_id", "text").join(whole, "message_id", "left_anti")
    placed = roots(stored(whole.unionAll(by_passages(own, rest)), "parents"))
    return one.select("message_id", "role").join(own, "message_id", "left").join(placed, "message_id", "left").select(
        F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "message_id", "parent_id", "role", F.coalesce("text", F.lit("")).alias("text"))


def roots(parents: DataFrame) -> DataFrame:
    """Start and depth of every reply in ``parents`` (message_id, parent_id).

    Each round doubles how far up a message sees. Those that still see a reply above
    them after as many rounds as the longest chain could need are in or below a
    circle. The smallest message of a circle becomes its start.
    """
    replies = parents.count()
    above = parents.select("message_id", F.col("parent_id").alias("root"), F.lit(1).cast("long").alias("depth"),
                           F.least("message_id", "parent_id").alias("least"))
    rounds = 0
    while True:
        upper = above.select(F.col("message_id").alias("root"), F.col("root").alias("next"),
                             F.col("depth").alias("more"), F.col("least").alias("next_least"))
        joined = above.join(upper, "root", "left")
        moved = joined.where("next is not null")
        if moved.isEmpty():
            return parents.join(above.select("message_id", "root", "depth"), "message_id")
        if 2**rounds > replies:
            break
        above = stored(joined.select("message_id", F.coalesce("next", "root").alias("root"),
                                     (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                                     F.least("least", "next_least").alias("least")), "above")
        rounds += 1
    # what a message of a circle sees, and sees above it, is the whole circle
    circle = moved.select(F.col("root").alias("message_id")).distinct().join(above, "message_id")
    start = circle.select(F.col("least").alias("message_id")).distinct()
    return roots(stored(parents.join(start, "message_id", "left_anti"), "parents"))
