-- Event type and action of every collector event from its service and the
-- lower-cased message (null as empty); the collector's own classes are ignored.
WITH m AS (
    SELECT event_id, service, lower(coalesce(message, '')) AS m
    FROM collector_events
)
SELECT
    event_id,
    service,
    CASE service WHEN 'Manager' THEN 'CONFIG' WHEN 'syslog' THEN 'SYSLOG' ELSE service END AS event_type,
    CASE
        WHEN service = 'OSPF' THEN
            CASE WHEN contains(m, 'full to down') THEN 'NEIGHBOR_DOWN' ELSE 'STATE_CHANGE' END
        WHEN service = 'SECURITY' THEN
            CASE
                WHEN contains(m, 'port scan') THEN 'PORT_SCAN'
                WHEN contains(m, 'mac') AND contains(m, 'blocked') THEN 'MAC_BLOCKED'
                ELSE 'GENERIC'
            END
        WHEN service = 'SNMP' THEN
            CASE WHEN contains(m, 'authentication failure') THEN 'AUTH_FAILURE' ELSE 'GENERIC' END
        WHEN service = 'PORT' THEN
            CASE
                WHEN contains(m, 'state to down') THEN 'PORT_DOWN'
                WHEN contains(m, 'state to up') THEN 'PORT_UP'
                ELSE 'STATE_CHANGE'
            END
        WHEN service = 'DHCP_SNOOP' THEN 'PACKET_DROPPED'
        WHEN service = 'VLAN' THEN
            CASE
                WHEN contains(m, 'added') THEN 'VLAN_ADDED'
                WHEN contains(m, 'removed') THEN 'VLAN_REMOVED'
                ELSE 'CHANGE'
            END
        WHEN service = 'IDM' THEN
            CASE WHEN contains(m, 'acl error') THEN 'ACL_ERROR' ELSE 'GENERIC' END
        WHEN service = 'Manager' THEN
            CASE WHEN contains(m, 'configuration saved') THEN 'CONFIG_CHANGE' ELSE 'GENERIC' END
        WHEN service = 'syslog' THEN 'LOGGING_STARTED'
        ELSE 'UNKNOWN'
    END AS event_action
FROM m
