-- The raw census together with its revisions.
FROM main.qcew_raw UNION ALL FROM qcew_revisions
