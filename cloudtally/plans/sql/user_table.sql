-- Accounts with a federated identity; the identity with the greatest email, name, id wins.
SELECT a.id, i.displayname AS name, i.email, a.default_project_id AS default_project,
       a.enabled <> 0 AS enabled
FROM accounts a
JOIN (SELECT *, row_number() OVER (PARTITION BY user_id
                                   ORDER BY email DESC NULLS LAST, displayname DESC NULLS LAST,
                                            id DESC) AS rn
      FROM identities) i
  ON i.user_id = a.id AND i.rn = 1
