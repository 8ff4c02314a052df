"""Fuzzy name score, as one native expression per (name, term) pair.

Score of a lower-cased name against a lower-cased term:
1 for an empty term, 0 for an empty name, 1000 when equal.  A substring
scores 500, +200 when it is a prefix, +100 when some word (split on white
space, '_' and '-') starts with it.  Otherwise the term is matched greedily
as a subsequence: each hit scores 10; a hit right after the previous one
(the previous starts at -1) raises the streak and scores 5 x streak, other
hits reset it; a hit at index 0 or after a separator adds 20; finally
floor(term length / (last hit - first hit + 1) x 50) is added.  An
incomplete match scores 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUBSEQUENCE = """
aggregate(
  if(length({n}) > 0, sequence(0, length({n}) - 1), array()),
  named_struct('ti', 0, 'last', -1, 'streak', 0, 'score', 0, 'bonus', 0),
  (acc, i) -> if(
    acc.ti < length({t}) AND substring({n}, i + 1, 1) = substring({t}, acc.ti + 1, 1),
    named_struct(
      'ti', acc.ti + 1,
      'last', i,
      'streak', if(i = acc.last + 1, acc.streak + 1, 0),
      'score', acc.score + 10 + if(i = acc.last + 1, (acc.streak + 1) * 5, 0),
      'bonus', acc.bonus + if(i = 0 OR substring({n}, i, 1) rlike '[\\\\s_-]', 20, 0)),
    acc),
  acc -> if(acc.ti = length({t}),
            acc.score + acc.bonus
              + cast(floor(length({t}) / (acc.last - (locate(substring({t}, 1, 1), {n}) - 1) + 1) * 50) as int),
            0))
"""

_SCORE = """
CASE
  WHEN {t} = '' THEN 1
  WHEN {n} = '' THEN 0
  WHEN {n} = {t} THEN 1000
  WHEN contains({n}, {t}) THEN
    500 + if(startswith({n}, {t}), 200, 0)
        + if(exists(split({n}, '[\\\\s_-]+'), w -> startswith(w, {t})), 100, 0)
  ELSE ({sub})
END
"""


def fuzzy_score(name_col: str, term_col: str) -> Column:
    """Integer score of column ``name_col`` against ``term_col`` (both
    already lower-cased; NULL counts as empty)."""
    n = f"coalesce({name_col}, '')"
    t = f"coalesce({term_col}, '')"
    sub = _SUBSEQUENCE.format(n=n, t=t)
    return F.expr(_SCORE.format(n=n, t=t, sub=sub)).cast("int")
