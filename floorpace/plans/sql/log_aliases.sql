-- Aliases keyed by upper-cased text, pointing at upper-cased logins.
SELECT upper(alias) AS k, upper(username) AS u FROM name_aliases
