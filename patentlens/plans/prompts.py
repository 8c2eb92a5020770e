"""Prompts for every persona and round of the recorded debates.

A prompt is put together from five parts: who speaks, what is asked, the
patent, what everyone said in the round before, and what a valid reply holds.
All parts are string expressions over one row per debate, which already carries
all rounds; only the patent text is joined, once per debate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from patentlens.functions.columns import strip_ws
from patentlens.plans.debate import traces
from patentlens.sources.tables import read_table

#: What each persona looks at.
ROLES = {
    "Technology": "You are an engineer. Weigh how new the mechanism is, whether it would work, and how hard it is to work around.",
    "Application": "You develop products. Weigh which products could use the invention and what stands between it and a working one.",
    "User": "You speak for the people who would use it. Weigh what gets better for them and what they would have to give up.",
    "Ecosystem": "You watch suppliers, standards and rules. Weigh who else must move before the invention can spread.",
    "BusinessModel": "You invest. Weigh who would pay, how much, and whether the owner could keep the gains.",
}
OTHER_ROLE = "You are an independent expert."
TASK = "Will later patents build on this one far more than on others of its time?"
#: The rules that a reply is checked against.
REPLY = ("Reply with a single JSON object and nothing around it.\n"
         "- prediction: 1 for yes, 0 for no\n"
         "- confidence_for: a number from 0.5 to 1, how sure you are of the prediction\n"
         "- confidence_against: the rest up to 1\n"
         "- reason: a string of one or two sentences")
REPLY_ACTIONS = ("\n- actions: a list with one entry for each persona above, yourself included; an entry has target_agent, "
                 "action (the word Support or the word Attack) and action_reason (a string)")


def _said(turns: Column) -> Column:
    """What every persona said in a round, one line each, in the order of their names."""
    percent = lambda t: F.round(100 * t["confidence_for"]).cast("int").cast("string")
    line = lambda t: F.concat_ws("", F.lit("* "), t["agent"], F.lit(" says "), F.when(t["prediction"] == 1, "yes").otherwise("no"),
                                 F.lit(" ("), percent(t), F.lit("% sure): "), t["reason"])
    return F.array_join(F.array_sort(F.transform(turns, line)), "\n")


def render_prompts(debates: DataFrame, patents: DataFrame, roles: Mapping[str, str] = ROLES, task: str = TASK) -> DataFrame:
    """One prompt per debate, round and persona, with the texts taken as they are.

    A debate whose patent is missing falls back to its own record of the title.
    """
    text = patents.select("patent_id", "title", "abstract")
    rows = debates.select("trace_id", strip_ws("patent_id").alias("patent_id"), "patent_title", "rounds").join(text, "patent_id", "left")
    patent = F.concat_ws("\n", F.concat(F.lit("Patent: "), F.trim(F.coalesce("title", "patent_title", F.lit("untitled")))), F.col("abstract"))
    rows = rows.select("trace_id", "patent_id", "rounds", patent.alias("patent"), F.posexplode("rounds").alias("round", "turns"))
    earlier = F.when(F.col("round") > 0, F.concat(F.lit("In the last round:\n"), _said(F.get("rounds", F.col("round") - 1))))
    rows = rows.select("trace_id", "patent_id", "round", "patent", earlier.alias("earlier"), F.explode("turns.agent").alias("agent"))
    role = F.lit(OTHER_ROLE)
    for name, words in roles.items():
        role = F.when(F.col("agent") == name, words).otherwise(role)
    reply = F.concat(F.lit(REPLY), F.when(F.col("round") > 0, REPLY_ACTIONS).otherwise(""))
    return rows.select("trace_id", "patent_id", "round", "agent",
                       F.concat_ws("\n\n", role, F.lit(task), "patent", "earlier", reply).alias("prompt"))


def prompt_render(spark: SparkSession, root: str) -> DataFrame:
    """One rendered prompt per recorded debate, round and persona."""
    return render_prompts(traces(spark, root), read_table(spark, root, "patent"))
