WITH audited AS (
    SELECT lower(coalesce(user_id, '')) AS actor, activity FROM {{connection_audit_export}}
), pairs(summary_by, subject, member) AS (
    SELECT 'user', actor, activity FROM audited
    UNION ALL
    SELECT 'activity', activity, actor FROM audited
)
SELECT summary_by, subject, count(*) AS events, count(DISTINCT member) AS member_count,
       string_agg(DISTINCT member, ', ' ORDER BY member) AS members
FROM pairs
GROUP BY ALL
