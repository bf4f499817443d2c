-- Headline cost totals (as_of 2026-01-01).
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
)
SELECT
    coalesce(sum(Cost), 0) AS total_cost,
    coalesce(sum(Cost) FILTER (WHERE Date BETWEEN DATE '2025-10-01' AND DATE '2025-12-14'), 0) AS development_cost,
    coalesce(sum(Cost) FILTER (WHERE Date BETWEEN DATE '2025-10-01' AND DATE '2025-12-14' AND Resource <> 'Databricks'), 0) AS development_cost_without_databricks,
    coalesce(sum(Cost) FILTER (WHERE Date BETWEEN DATE '2025-12-15' AND DATE '2025-12-31'), 0) AS running_cost
FROM mapped
