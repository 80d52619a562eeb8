-- The events of the last 30 days whose activity concerns a gateway, data source or connection.
SELECT event_id, created_at, user_id, activity, dataset_name, dataset_id, workspace_name,
       workspace_id, gateway_id, datasource_type, connection_name, client_ip, user_agent
FROM {{clean_events}}
WHERE event_date BETWEEN DATE '2026-03-02' AND DATE '2026-04-01'
  AND activity IN (
      'SetScheduledRefresh', 'GetDatasources', 'UpdateDatasources', 'BindToGateway',
      'SetAllConnections', 'CreateGateway', 'AddGatewayClusterDatasource',
      'UpdateGatewayClusterDatasource', 'DeleteGatewayClusterDatasource', 'AddGatewayClusterUser',
      'DeleteGatewayClusterUser', 'SetGatewayClusterDatasourceCredentials', 'TakeOverDatasource',
      'CreateConnection', 'UpdateConnection', 'DeleteConnection', 'ShareConnection',
      'UnshareConnection', 'CreateCloudDatasource', 'UpdateCloudDatasource', 'DeleteCloudDatasource'
  )
