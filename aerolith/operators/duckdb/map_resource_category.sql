-- Resource types with their category and row count.
SELECT ResourceType,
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
    END AS Resource,
    count(*) AS rows
FROM cost_export GROUP BY ResourceType
