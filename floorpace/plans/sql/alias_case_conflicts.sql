-- Aliases sharing their upper-cased text with another alias.
SELECT a.alias, a.username, upper(a.alias) AS alias_upper, g.n, g.same_worker
FROM name_aliases a JOIN (
  SELECT upper(alias) AS k, count(*)::BIGINT AS n, count(DISTINCT upper(username)) = 1 AS same_worker
  FROM name_aliases GROUP BY 1 HAVING count(*) > 1) g ON g.k = upper(a.alias)
