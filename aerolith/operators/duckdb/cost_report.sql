-- Cost per period, day and category with the period total (as_of 2026-01-01).
WITH mapped AS (
    SELECT
        CAST(UsageDate AS DATE) AS Date,
        Cost,
        CASE ResourceType
            WHEN 'microsoft.compute/disks' THEN 'Databricks'
            WHEN 'microsoft.web/sites' THEN 'Others'
            WHEN 'microsoft.network/publicipaddresses' THEN 'Databricks'
            WHEN 'microsoft.compute/virtualmachines' THEN 'Databricks'
            WHEN 'microsoft.operationalinsights/workspaces' THEN 'Others'
            WHEN 'microsoft.network/natgateways' THEN 'Databricks'
            WHEN 'microsoft.datafactory/factories' THEN 'ADF'
            WHEN 'microsoft.sql/servers' THEN 'Others'
            WHEN 'microsoft.storage/storageaccounts' THEN 'ADLS'
            WHEN 'microsoft.databricks/workspaces' THEN 'Databricks'
        END AS Resource
    FROM cost_export
),
tagged AS (
    SELECT 'total' AS period, * FROM mapped
    UNION ALL SELECT 'development', * FROM mapped WHERE Date BETWEEN DATE '2025-10-01' AND DATE '2025-12-14'
    UNION ALL SELECT 'development_without_databricks', * FROM mapped WHERE Date BETWEEN DATE '2025-10-01' AND DATE '2025-12-14' AND Resource <> 'Databricks'
    UNION ALL SELECT 'running', * FROM mapped WHERE Date BETWEEN DATE '2025-12-15' AND DATE '2025-12-31'
)
SELECT period, Date, Resource, CAST(CASE Resource WHEN 'ADLS' THEN 1 WHEN 'ADF' THEN 2 WHEN 'Databricks' THEN 3 WHEN 'Others' THEN 4 END AS INTEGER) AS position, sum(Cost) AS cost, sum(sum(Cost)) OVER (PARTITION BY period) AS period_cost
FROM tagged GROUP BY period, Date, Resource
