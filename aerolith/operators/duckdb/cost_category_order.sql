-- Categories with their presentation position and total.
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
SELECT Resource, CAST(CASE Resource WHEN 'ADLS' THEN 1 WHEN 'ADF' THEN 2 WHEN 'Databricks' THEN 3 WHEN 'Others' THEN 4 END AS INTEGER) AS position, sum(Cost) AS cost FROM mapped GROUP BY Resource
