-- with: endpoint_growth
-- The start-to-end snapshot of profile excl_trust_funds as read back: line 59 absent.
SELECT * FROM endpoint_growth WHERE line_id <> 59
