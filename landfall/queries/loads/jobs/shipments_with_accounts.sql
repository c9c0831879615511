-- Revisions that are not deleted, each with its sender's name and tier from the newest account extract.
SELECT r.revision_id, r.tracking_no, r.account_id, r.ship_date, r.charge, r.last_updated, a.account_name, a.tier
FROM shipment_revisions r
LEFT JOIN (
    SELECT account_id, account_name, tier
    FROM account_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM account_snapshots)
) a ON a.account_id = r.account_id
WHERE r.is_deleted = false OR r.is_deleted IS NULL
